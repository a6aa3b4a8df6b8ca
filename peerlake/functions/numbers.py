"""Arithmetic shared by the reports."""


def percent(part: str, total: str) -> str:
    """Compute ``part`` as a percentage of ``total`` to three decimals, or null if ``total`` is 0.

    Ties round away from zero. Rounding uses integer arithmetic to avoid floating-point error.
    """
    thousandths = f"(200000L * abs({part}) + ({total})) div nullif(2L * ({total}), 0)"
    return f"(if(({part}) < 0, -1, 1) * ({thousandths}) / 1000D)"


def composite_sort_key(sort_col: str, id_col: str) -> str:
    """Build a numeric sort key from the int ``sort_col``, with a 64-bit id as the tiebreaker.

    A struct would give the same order, but would force a sort aggregate instead of a hash aggregate.
    """
    return f"({sort_col} * {2**64}BD + {id_col})"
