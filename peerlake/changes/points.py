"""Point transfers: each started review moves one point from the checked peer to the reviewer."""

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from peerlake.changes.increments import checks_with_news, of_checks
from peerlake.derived.ledger import PAIR_KEY, derive_point_transfers
from peerlake.functions.sql import exprs, single_row_df
from peerlake.operators.narrowing import KeyRanges
from peerlake.operators.numbering import number_rows
from peerlake.runtime.scratch import materialize, scratch_scope
from peerlake.sources.tables import Tables
from peerlake.sources.warehouse import Snapshot, Transaction, Warehouse

# Tracks the ``p2p_id`` of each review Start already applied to the ledger, for idempotency.
PAID_REVIEWS = "paid_reviews"

_LEDGER = "transferred_points"


def build_ledger_updates(tables: Tables, transfers: DataFrame) -> DataFrame:
    """Build the ledger rows to update or insert for ``transfers``.

    Existing pairs are credited on their lowest-id row. New pairs get the next ids, ordered by their
    first transfer. A warehouse reads only the ledger pages that contain these pairs.
    """
    deltas = transfers.groupBy(*PAIR_KEY).agg(
        *exprs("count(*) AS gained", "min(p2p_id) AS first_move")
    )
    existing_rows = (
        tables.lookup(_LEDGER, transfers.select(PAIR_KEY).distinct())
        .groupBy(*PAIR_KEY)
        .agg(*exprs("min(id) AS id", "min_by(points_amount, id) AS held"))
    )
    merged_df = deltas.join(existing_rows, PAIR_KEY, "left")
    return number_rows(merged_df, ["first_move"], new_pair="id IS NULL").selectExpr(
        f"coalesce(id, {tables.last_id(_LEDGER)}L + new_pair) AS id",
        *PAIR_KEY,
        "coalesce(held, 0) + gained AS points_amount",
    )


def upsert_transfers(transaction: Transaction, transfers: DataFrame) -> None:
    """Upsert ``transfers`` into the ledger and mark their reviews as paid."""
    transaction.upsert(_LEDGER, build_ledger_updates(transaction, transfers), ["id"])
    transaction.append(PAID_REVIEWS, transfers.select("p2p_id"))


def get_first_ledger_row(snapshot: Snapshot, **pair: str) -> Row | None:
    """Return the lowest-id ledger row for a (``checking_peer``, ``checked_peer``) pair, if any."""
    return snapshot.find(_LEDGER, **pair).orderBy("id").first()


def upsert_single_transfer(
    transaction: Transaction, p2p_id: int, held: Row | None, **pair: str
) -> None:
    """Upsert a single transfer into the ledger and mark its review as paid.

    ``held`` is the pair's existing row from ``get_first_ledger_row``, or None for a new pair.
    """
    row_id = held.id if held else transaction.last_id(_LEDGER) + 1
    points = 1 + (held and held.points_amount or 0)
    update_df = single_row_df(
        transaction.spark, id=row_id, **pair, points_amount=points
    )
    transaction.upsert(_LEDGER, update_df, ["id"])
    transaction.append(PAID_REVIEWS, update_df.selectExpr(f"{p2p_id:d}L AS p2p_id"))


def apply_point_transfers(
    warehouse: Warehouse, tables: Tables, settled_before: date
) -> None:
    """Settle the unpaid reviews in ``tables`` for checks dated on or after ``settled_before``."""
    with scratch_scope(), warehouse.transaction() as transaction:
        _settle_unpaid_reviews(transaction, tables, settled_before)


def settle_stored_reviews(warehouse: Warehouse, settled_before: date) -> None:
    """Settle the warehouse's unpaid reviews for checks dated on or after ``settled_before``.

    Subsequent runs are incremental and process only checks with new rows.
    """
    with scratch_scope(), warehouse.transaction() as transaction:
        tables, check_id_columns = transaction, {"checks": "id", "p2p": "check_id"}
        changed_checks = checks_with_news(
            transaction, f"paid/{settled_before}", check_id_columns
        )
        if changed_checks is not None:
            tables = of_checks(
                tables, KeyRanges(materialize(changed_checks.distinct()), "check_id")
            )
        _settle_unpaid_reviews(transaction, tables, settled_before)


def _settle_unpaid_reviews(
    transaction: Transaction, tables: Tables, settled_before: date
) -> None:
    unsettled_checks = tables.checks.where(F.col("check_date") >= settled_before)
    apply_unpaid_transfers(
        transaction, derive_point_transfers(tables.p2p, unsettled_checks)
    )


def apply_unpaid_transfers(transaction: Transaction, transfers: DataFrame) -> None:
    """Apply ``transfers`` to the ledger, skipping those already applied by any job."""
    transfers = materialize(transfers)
    if transaction.has_rows(PAID_REVIEWS):
        paid_reviews = KeyRanges(transfers, "p2p_id").nearby(
            transaction[PAID_REVIEWS], "p2p_id"
        )
        transfers = materialize(transfers.join(paid_reviews, "p2p_id", "left_anti"))
    upsert_transfers(transaction, transfers)
