"""Small hand-built campaign tables for edge-case tests.

All rows are made up for the tests: ids, cards and offers are invented.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from cohortcast.config import (
    CLIENT_CARDS_SCHEMA,
    OFFER_GRID_SCHEMA,
    OFFER_SHEET,
    RECEIPTS_SCHEMA,
    REGISTRY_SCHEMA,
    SALE_LINES_SCHEMA,
    STAGE_DAYS,
)
from cohortcast.sources.tables import CampaignTables


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def offer_grid_rows(blank: set[tuple[int, int, int]] = frozenset(), drop_stage=None, repeat_stage=None):
    """Cells of an offer sheet: both blocks, offers named R<round>-A<audience>-D<stage>.

    `blank` holds (round, audience, stage) cells written as 'N/A'; `drop_stage`
    and `repeat_stage` take (round, stage) to remove or duplicate a header label.
    """
    cells = [(OFFER_SHEET, 1, 1, "title"), ("Черновик", 3, 2, "1 день")]
    for round_no, header in ((1, 3), (2, 14)):
        cells.append((OFFER_SHEET, header, 1, "Аудитория / день"))
        col = 2
        labels = list(STAGE_DAYS)
        for stage in labels:
            if drop_stage == (round_no, stage):
                col += 1
                continue
            cells.append((OFFER_SHEET, header, col, f"{stage} день"))
            for a in range(1, 6):
                v = "N/A" if (round_no, a, stage) in blank else f"R{round_no}-A{a}-D{stage}"
                cells.append((OFFER_SHEET, header + a, col, v))
            col += 1
        if repeat_stage and repeat_stage[0] == round_no:
            cells.append((OFFER_SHEET, header, col, f"{repeat_stage[1]} день"))
            col += 1
        cells.append((OFFER_SHEET, header, col, "Комментарий"))
        for a in range(1, 6):
            cells.append((OFFER_SHEET, header + a, 1, f"Группа {a}"))
    return cells


def tables(
    spark: SparkSession,
    clients,
    receipts=(),
    sales=(),
    registry=(),
    grid=None,
) -> CampaignTables:
    sales_rows = [
        (c, 1, "SKU-1", 1, 10.0, ts("2024-05-01 10:00"), ts("2024-05-01 11:00"), None) for c in sales
    ]
    receipt_rows = [(c, card, ts("2024-05-01 10:00"), 1, 10.0) for c, card in receipts]
    return CampaignTables(
        client_cards=spark.createDataFrame(list(clients), CLIENT_CARDS_SCHEMA),
        receipts=spark.createDataFrame(receipt_rows, RECEIPTS_SCHEMA),
        online_sales=spark.createDataFrame(sales_rows, SALE_LINES_SCHEMA),
        push_registry=spark.createDataFrame([(p,) for p in registry], REGISTRY_SCHEMA),
        offer_grid=spark.createDataFrame(grid if grid is not None else offer_grid_rows(), OFFER_GRID_SCHEMA),
    )
