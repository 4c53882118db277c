"""Derive the general ledger from sales lines and write it as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.ledger import OPEX_RATIO, daily_totals, ledger_blocks, number_postings
from ledgerline.sources.storage import ensure_checkpoint_dir
from ledgerline.sources.versions import publish_table
from ledgerline.sources.warehouse import Warehouse


def derive_general_ledger(spark: SparkSession, source: str, target: str, ratio: float = OPEX_RATIO) -> DataFrame:
    """Write the derived ledger as the current version of ``target`` and
    return the written table.

    The sales are scanned once, into totals per day and account that are
    checkpointed (to the session's checkpoint folder); every posting derives
    from those, so a lost executor recomputes only from the checkpoint.
    """
    ensure_checkpoint_dir(spark)
    wh = Warehouse.open(spark, source)
    totals = daily_totals(wh.sales(), wh.products()).checkpoint()
    blocks = ledger_blocks(totals, wh.calendar(), wh.weights(), wh.cost_centers(), ratio)
    return publish_table(number_postings(blocks), target)
