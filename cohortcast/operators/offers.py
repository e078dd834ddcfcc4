"""The offer workbook, from a table of cells to a validated long offer table.

The sheet holds two stacked blocks. Each block is a header row of stage labels
('N день') over five audience rows; the audience is the row's position below
the header, whatever its caption says. The long form (round_no, audience,
stage_day, offer) has a fixed, validated size of 2 x 5 x 21 rows, so it is safe
to broadcast into the recipient joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.config import (
    AUDIENCES,
    MISSING_MARKERS,
    OFFER_SHEET,
    OFFERS_SCHEMA,
    ROUNDS,
    STAGE_DAYS,
    RoundSpec,
)
from cohortcast.functions.labels import stage_label, stage_of_label


class OfferSheetError(ValueError):
    """The offer sheet cannot serve a run: a reachable stage is missing or repeated."""


def sheet_cells(grid: DataFrame, sheet: str = OFFER_SHEET) -> DataFrame:
    return grid.where(F.col("sheet") == sheet)


def block_cells(grid: DataFrame, header_row: int, n_rows: int = AUDIENCES, sheet: str = OFFER_SHEET) -> DataFrame:
    """Cells of one block: the header row and the `n_rows` rows below it."""
    return sheet_cells(grid, sheet).where(
        F.col("row_no").between(header_row, header_row + n_rows)
    ).select("row_no", "col_no", "value")


def header_cells(grid: DataFrame, header_row: int, sheet: str = OFFER_SHEET) -> DataFrame:
    """(col_no, header) of a block's header row."""
    return sheet_cells(grid, sheet).where(F.col("row_no") == header_row).select(
        "col_no", F.col("value").alias("header")
    )


def body_cells(grid: DataFrame, header_row: int, n_rows: int = AUDIENCES, sheet: str = OFFER_SHEET) -> DataFrame:
    """(row_no, col_no, value) of the rows below a block's header."""
    return sheet_cells(grid, sheet).where(
        F.col("row_no").between(header_row + 1, header_row + n_rows)
    ).select("row_no", "col_no", "value")


def promote_header(grid: DataFrame, header_row: int, sheet: str = OFFER_SHEET) -> DataFrame:
    """Each body cell labelled with its column's header text (NULL when absent)."""
    return body_cells(grid, header_row, sheet=sheet).join(
        header_cells(grid, header_row, sheet), "col_no", "left"
    ).select("row_no", "col_no", "header", "value")


def _audiences(spark: SparkSession, n: int = AUDIENCES) -> DataFrame:
    return spark.range(1, n + 1).select(F.col("id").cast("int").alias("audience"))


def _audience_array(n: int = AUDIENCES):
    return F.array(*[F.lit(a) for a in range(1, n + 1)])


def number_audiences(grid: DataFrame, header_row: int, sheet: str = OFFER_SHEET) -> DataFrame:
    """Body rows numbered 1..5 by position, with their column-1 caption.

    Every position gets a row, also a sheet row with no cells at all.
    """
    captions = sheet_cells(grid, sheet).where(F.col("col_no") == 1).select(
        F.col("row_no"), F.col("value").alias("caption")
    )
    positions = _audiences(grid.sparkSession).withColumn(
        "row_no", (F.col("audience") + header_row).cast("int")
    )
    return positions.join(F.broadcast(captions), "row_no", "left").select(
        "audience", "row_no", "caption"
    )


def unpivot_block(grid: DataFrame, header_row: int, sheet: str = OFFER_SHEET) -> DataFrame:
    """The wide block (one column per header label) reshaped to long form.

    One row per audience 1..5 and per non-null header label, with the stage the
    label names (NULL for labels such as 'Комментарий') and the raw cell text.
    Missing-value markers are kept as text here.
    """
    labels = header_cells(grid, header_row, sheet).where(F.col("header").isNotNull())
    body = body_cells(grid, header_row, sheet=sheet).select(
        (F.col("row_no") - header_row).cast("int").alias("audience"), "col_no", "value"
    )
    grid_keys = labels.withColumn("audience", F.explode(_audience_array()))
    return grid_keys.join(body, ["audience", "col_no"], "left").select(
        "audience",
        F.col("header").alias("label"),
        stage_of_label("header").alias("stage_day"),
        "value",
    )


def unpivot_offer_matrix(wide: DataFrame, id_column: str = "audience") -> DataFrame:
    """A wide matrix (one column per stage label, one row per audience) to long form.

    All label columns are cast to text first, since a sheet mixes numbers and
    words and unpivot needs one value type. Output: audience, label, stage_day
    (NULL for labels that are not '<N> день'), value.
    """
    labels = [c for c in wide.columns if c != id_column]
    as_text = wide.select(id_column, *[F.col(f"`{c}`").cast("string").alias(c) for c in labels])
    long = as_text.unpivot(id_column, labels, "label", "value")
    return long.select(
        F.col(id_column).cast("int").alias("audience"),
        "label",
        stage_of_label("label").alias("stage_day"),
        "value",
    )


def _stages(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(d,) for d in STAGE_DAYS], "stage_day int").select(
        "stage_day", stage_label("stage_day").alias("header")
    )


def blank_to_null(value) -> F.Column:
    """NULL for a missing cell or one of the spreadsheet missing-value markers."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(~v.isin(*MISSING_MARKERS), v)


def stage_columns(grid: DataFrame, spec: RoundSpec, sheet: str = OFFER_SHEET) -> DataFrame:
    """(stage_day, col_no) for header cells whose text is exactly a stage label."""
    return header_cells(grid, spec.header_row, sheet).join(
        F.broadcast(_stages(grid.sparkSession)), "header", "inner"
    ).select("stage_day", "col_no")


def grid_validation(grid: DataFrame, sheet: str = OFFER_SHEET) -> DataFrame:
    """Per round and stage: header columns carrying the label, blank audience cells, status.

    42 rows (2 rounds x 21 stages). status is 'missing', 'duplicate' or 'ok';
    reachable marks the stages the round can serve.
    """
    spark = grid.sparkSession
    parts = []
    for spec in ROUNDS.values():
        cols = stage_columns(grid, spec, sheet)
        counts = cols.groupBy("stage_day").agg(F.count(F.lit(1)).cast("int").alias("header_columns"))
        # An audience row is blank for a stage when none of the stage's columns
        # holds an offer in it (so a repeated column never counts a row twice).
        blanks = (
            offer_table_unchecked(grid, spec, sheet)
            .groupBy("stage_day", "audience")
            .agg(F.max(F.col("offer").isNotNull()).alias("_has_offer"))
            .groupBy("stage_day")
            .agg(F.sum((~F.col("_has_offer")).cast("int")).cast("int").alias("blank_cells"))
        )
        part = (
            _stages(spark)
            .select("stage_day")
            .join(counts, "stage_day", "left")
            .join(blanks, "stage_day", "left")
            .select(
                F.lit(spec.round_no).cast("int").alias("round_no"),
                "stage_day",
                F.coalesce("header_columns", F.lit(0)).cast("int").alias("header_columns"),
                F.coalesce("blank_cells", F.lit(AUDIENCES)).cast("int").alias("blank_cells"),
                F.col("stage_day").isin(*spec.reachable).alias("reachable"),
            )
        )
        parts.append(part)
    out = parts[0].unionByName(parts[1])
    status = (
        F.when(F.col("header_columns") == 0, "missing")
        .when(F.col("header_columns") > 1, "duplicate")
        .otherwise("ok")
    )
    return out.select(
        "round_no", "stage_day", "header_columns", "blank_cells", status.alias("status"), "reachable"
    )


def offer_table_unchecked(grid: DataFrame, spec: RoundSpec, sheet: str = OFFER_SHEET) -> DataFrame:
    """One round's long offers: audience x the 21 stages, offer NULL when blank."""
    spark = grid.sparkSession
    cols = stage_columns(grid, spec, sheet)
    body = body_cells(grid, spec.header_row, sheet=sheet).select(
        (F.col("row_no") - spec.header_row).cast("int").alias("audience"), "col_no", "value"
    )
    # Stage columns are header cells of one sheet row: bounded by the sheet width.
    cells = F.broadcast(cols).join(body, "col_no", "inner").select("audience", "stage_day", "value")
    keys = _audiences(spark).withColumn(
        "stage_day", F.explode(F.array(*[F.lit(d) for d in STAGE_DAYS]))
    )
    # Cells of five sheet rows under at most one column per stage once the
    # block is validated: small and of fixed size, so broadcast.
    return keys.join(F.broadcast(cells), ["audience", "stage_day"], "left").select(
        F.lit(spec.round_no).cast("int").alias("round_no"),
        "audience",
        "stage_day",
        blank_to_null("value").alias("offer"),
    )


def validate_offer_block(grid: DataFrame, spec: RoundSpec, sheet: str = OFFER_SHEET) -> None:
    """Raises OfferSheetError when a reachable stage label is missing or any stage repeats.

    The check collects at most 21 rows, one per stage.
    """
    checks = (
        stage_columns(grid, spec, sheet)
        .groupBy("stage_day")
        .count()
        .collect()
    )
    seen = {r["stage_day"]: r["count"] for r in checks}
    repeated = sorted(d for d, n in seen.items() if n > 1)
    missing = sorted(d for d in spec.reachable if d not in seen)
    if repeated or missing:
        raise OfferSheetError(
            f"offer block of round {spec.round_no} (header row {spec.header_row}): "
            f"missing stages {missing}, repeated stages {repeated}"
        )


def offer_table(grid: DataFrame, spec: RoundSpec, sheet: str = OFFER_SHEET) -> DataFrame:
    """Validated long offers of one round (105 rows)."""
    validate_offer_block(grid, spec, sheet)
    return offer_table_unchecked(grid, spec, sheet)


def load_offers(grid: DataFrame, sheet: str = OFFER_SHEET) -> DataFrame:
    """Both rounds' validated offers: 210 rows keyed by round_no, audience, stage_day."""
    parts = [offer_table(grid, spec, sheet) for spec in ROUNDS.values()]
    return parts[0].unionByName(parts[1]).select(*[f.name for f in OFFERS_SCHEMA.fields])


def offer_lookup(df: DataFrame, offers: DataFrame, round_no: int) -> DataFrame:
    """Attaches the offer at (audience, stage_day); NULL when there is no stage or a blank cell.

    The offer table has a fixed size (5 audiences x 21 stages per round), so
    broadcasting it is bounded regardless of data volume.
    """
    o = offers.where(F.col("round_no") == round_no).select("audience", "stage_day", "offer")
    return df.join(F.broadcast(o), ["audience", "stage_day"], "left")


def drop_blank_offers(df: DataFrame) -> DataFrame:
    """Rows with no stage or a blank offer cell are not sent."""
    return df.where(F.col("offer").isNotNull())
