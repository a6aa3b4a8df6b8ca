"""Finding credentials in text with built-in functions, also those that only count together."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlake.functions.sql import quoted, with_computed
from peerlake.llm.documents import (
    pack_source_row,
    text_key,
    unpack_source_row,
    sanitize_text,
)
from peerlake.llm.staging import StagedTable
from peerlake.operators.combine import lookup_join


class Detector(NamedTuple):
    """One kind of finding. Its matches are leftmost and do not overlap each other.

    ``role`` is the part that it plays in a credential. A ``strong`` finding is reported alone. A
    match is dropped, but still uses up its text, unless it also holds the pattern ``valid``.
    """

    kind: str
    role: str
    strong: bool
    pattern: str
    valid: str | None = None


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]"
_LOOSE_VALUE = r"""[^\s"',;&]+"""

DETECTORS = (
    Detector(
        "assign",
        "secret",
        True,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}{_VALUE}+",
        valid=rf"^[A-Za-z_]+{_ASSIGNMENT_OPERATOR}{_VALUE}{{8}}",
    ),
    Detector("access", "identifier", True, r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", "secret", True, r"[0-9a-f]{32,}"),
    Detector(
        "weak_password",
        "secret",
        False,
        rf"(?i)p(?:assw(?:or)?d(?>{_ASSIGNMENT_OPERATOR})(?!{_VALUE}{{8}})|(?<![a-z]p)(?:wd|ass){_ASSIGNMENT_OPERATOR})"
        + _LOOSE_VALUE,
    ),
    Detector(
        "bare_key",
        "secret",
        False,
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/]))"
        r"(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{40}",
    ),
    Detector("url_login", "secret", False, r"://[\w.%+-]+:[^\s/@]+@"),
    Detector(
        "account",
        "identifier",
        False,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|account|uid|(?:client|key)_?id){_ASSIGNMENT_OPERATOR}"
        + _LOOSE_VALUE,
    ),
    Detector(
        "endpoint",
        "endpoint",
        False,
        rf"(?i)(?:(?<![a-z])(?:host(?:name)?|server){_ASSIGNMENT_OPERATOR}(?:[a-z]+://)?[a-z0-9][a-z0-9.-]*"
        r"|(?<=://)[a-z0-9.-]++(?![\w%+]*:[^\s/@]+@)"
        r"|(?<=@)(?<=://[^\s/@]{1,200}@)[a-z0-9.-]+"
        r"|(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))(?::\d{1,5})?",
    ),
)

# An empty line, or a section heading as in configuration files, begins a new scope.
_SCOPE_BREAK = Detector("break", "break", False, r"\n[\t\r\x20]*(?:\n|\[[^\[\]\n]+\])")


def scan_credentials(docs: DataFrame, reach: int = 200) -> DataFrame:
    """``docs`` with its ``findings``: ``(start, end, kind, role, linked)`` in order of position.

    Positions count code points from 0, cover the whole match and exclude the end. A finding is
    ``linked`` if a complementary part lies in the same scope, at most ``reach`` characters away: a
    secret complements an identifier or an endpoint. Weak findings are reported only if linked.

    Null and empty texts have no findings. Copies of a text are linked once and all get the result.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    parts = StagedTable(_find_candidate_parts(docs)).rows
    linked = _find_linked_parts(parts, reach).withColumn("linked", F.lit(True))
    reported = (
        parts.join(linked, ["text_key", "start", "kind"], "left")
        .fillna({"linked": False})
        .where("strong OR linked")
        .groupBy("text_key")
        .agg(
            F.expr(
                "array_sort(collect_list((start, end, kind, role, linked))) AS findings"
            )
        )
    )
    rows = docs.select(pack_source_row(docs.columns), text_key().alias("text_key"))
    joined = lookup_join(rows, reported, ["text_key"])
    return unpack_source_row(joined, findings=F.coalesce("findings", F.array()))


def _find_candidate_parts(docs: DataFrame) -> DataFrame:
    """``(text_key, scope, start, end, kind, role, strong)`` of each distinct text's candidates."""
    # Nothing is reported without a strong finding or a secret, so these screen texts for the rest.
    screens = [
        detector
        for detector in DETECTORS
        if detector.strong or detector.role == "secret"
    ]
    suspicious = " OR ".join(
        f"text RLIKE {quoted(detector.pattern)}" for detector in screens
    )
    suspects = docs.where(suspicious).select(sanitize_text().alias("text"))
    matches = ", ".join(
        _matches_expr(detector) for detector in (*DETECTORS, _SCOPE_BREAK)
    )
    found = (
        with_computed(suspects.distinct(), matches=f"concat({matches})")
        .select(text_key().alias("text_key"), "matches")
        .selectExpr("text_key", "inline(matches)")
    )
    of_text = Window.partitionBy("text_key")
    of_kind = Window.partitionBy("text_key", "kind").orderBy("number")
    return (
        found.repartition("text_key")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(of_kind))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn(
            "scope", F.count_if(F.col("role") == "break").over(of_text.orderBy("start"))
        )
        .where("valid AND role <> 'break'")
        .select("text_key", "scope", "start", "end", "kind", "role", "strong")
    )


def _matches_expr(detector: Detector) -> str:
    """The matches in ``text``, each with its length and that of the gap before it.

    Their running sum gives positions in linear time, where searching on from each match would not.
    """
    pattern = quoted(detector.pattern)
    valid = f"found.hit RLIKE {quoted(detector.valid)}" if detector.valid else "true"
    pairs = (
        f"zip_with(regexp_extract_all(text, {pattern}, 0), split(text, {pattern}), "
        "(hit, gap) -> named_struct('hit', hit, 'gap', length(gap)))"
    )
    return f"""
        transform(filter({pairs}, found -> found.hit IS NOT NULL), (found, number) -> named_struct(
            'kind', '{detector.kind}', 'role', '{detector.role}', 'strong', {detector.strong},
            'number', number, 'gap', found.gap, 'length', length(found.hit), 'valid', {valid}))
    """


def _find_linked_parts(parts: DataFrame, reach: int) -> DataFrame:
    """``(text_key, start, kind)`` of the parts that an interval join pairs with a complement.

    Intervals meet on the cells of a grid, so a part is compared with its neighbours only, however
    many findings a text has.
    """

    def on_grid(rows: DataFrame, margin: int) -> DataFrame:
        cells = (
            f"sequence((start - {margin}) div {reach}, (end + {margin}) div {reach})"
        )
        return rows.selectExpr(
            "text_key", "scope", "(start, end, kind)", f"explode({cells})"
        )

    place = ["text_key", "scope"]
    secrets = on_grid(parts.where("role = 'secret'"), reach).toDF(
        *place, "secret", "cell"
    )
    others = on_grid(parts.where("role <> 'secret'"), 0).toDF(*place, "other", "cell")
    return (
        secrets.join(others, [*place, "cell"])
        .where(
            f"greatest(secret.start - other.end, other.start - secret.end) BETWEEN 0 AND {reach}"
        )
        .selectExpr("text_key", "inline(array(secret, other))")
        .drop("end")
        .distinct()
    )
