"""Schemas, round specifications and the fixed vocabulary of the campaign."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

DEFAULT_AS_OF = dt.date(2024, 6, 1)

CLIENT_CARDS_SCHEMA = T.StructType(
    [
        T.StructField("push_id", T.LongType()),
        T.StructField("card_number", T.LongType()),
        T.StructField("createdate", T.TimestampNTZType()),
    ]
)
RECEIPTS_SCHEMA = T.StructType(
    [
        T.StructField("id_check", T.LongType()),
        T.StructField("card_number", T.LongType()),
        T.StructField("check_time", T.TimestampNTZType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("total", T.DoubleType()),
    ]
)
SALE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("id_check", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("sku", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("sale_time", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("note", T.StringType()),
    ]
)
REGISTRY_SCHEMA = T.StructType([T.StructField("push_id", T.LongType())])
PUBLISHED_LISTS_SCHEMA = T.StructType(
    [
        T.StructField("run_day", T.DateType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("stage_day", T.IntegerType()),
        T.StructField("audience", T.IntegerType()),
        T.StructField("push_id", T.LongType()),
    ]
)
OFFER_GRID_SCHEMA = T.StructType(
    [
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("col_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)
OFFERS_SCHEMA = T.StructType(
    [
        T.StructField("round_no", T.IntegerType()),
        T.StructField("audience", T.IntegerType()),
        T.StructField("stage_day", T.IntegerType()),
        T.StructField("offer", T.StringType()),
    ]
)
RECIPIENT_COLUMNS = ["push_id", "createdate", "age_days", "audience", "stage_day", "offer"]

# Worksheet of the offer workbook that holds both offer blocks.
OFFER_SHEET = "Офферы без заказов"

# Number of stable test audiences clients are split into by id.
AUDIENCES = 5

# Milestone stages of the chain: day 1, then every third day up to 60.
STAGE_DAYS = (1,) + tuple(range(3, 61, 3))

# Cell texts that mean "no offer" in the workbook (the usual spreadsheet
# missing-value markers), compared exactly; "0" is a real offer.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Header of the first-round id lists expected by the push tool's importer:
# six column titles joined by tabs, all but the first in double quotes. The
# lists carry only the id, so the file has one column with this name.
EXPORT_HEADER = 'ID пользователя\t"Имя пользователя"\t"Дата проникновения в аудиторию"\t"Дата исчезновения из аудитории"\t"Номер телефона пользователя"\t"Номер карты пользователя"'

# Display labels: a stage is "N день" ("day N"), an audience "Аудитория N".
STAGE_LABEL_SUFFIX = " день"
AUDIENCE_LABEL_PREFIX = "Аудитория "


@dataclass(frozen=True)
class RoundSpec:
    """What differs between the two campaign rounds.

    window_days: registrations strictly after midnight of as_of - window_days[1]
      and, when window_days[0] is set, strictly before midnight of as_of - window_days[0].
    age_rule: "calendar" (date boundaries crossed) or "elapsed" (whole days to
      midnight of as_of, rounded down).
    stage_rule: "milestone" (round 1), "stretched" (round 2) or "period".
    enrols: whether the round enrols its one-day-old candidates before filtering.
    header_row: sheet row of the round's offer block header.
    reachable: stages the round can reach; the offer block must carry them.
    """

    round_no: int
    window_days: tuple[int | None, int]
    age_rule: str
    stage_rule: str
    enrols: bool
    header_row: int
    reachable: tuple[int, ...]


ROUND1 = RoundSpec(
    round_no=1,
    window_days=(None, 61),
    age_rule="calendar",
    stage_rule="milestone",
    enrols=True,
    header_row=3,
    reachable=STAGE_DAYS,
)
ROUND2 = RoundSpec(
    round_no=2,
    window_days=(60, 120),
    age_rule="elapsed",
    stage_rule="stretched",
    enrols=False,
    header_row=14,
    reachable=tuple(range(30, 58, 3)),
)
ROUNDS = {1: ROUND1, 2: ROUND2}


def as_date(value: dt.date | str | None) -> dt.date:
    """Normalise a run date given as date or ISO string; None means the default day."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
