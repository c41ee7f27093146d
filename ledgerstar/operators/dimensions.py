"""Dimension building: first attributes per natural key, unknown member, gapless ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.operators.keys import POSITION_RANGE, assign_ids
from ledgerstar.operators.util import as_list, stored

UNKNOWN_ID = 1
UNKNOWN_CODE = "INC"
UNKNOWN_TEXT = "Inconnu"


def with_unknown_member(dim: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Prepend the sentinel member; columns absent from ``values`` are null."""
    spark = dim.sparkSession
    types = dict(dim.dtypes)
    row = spark.range(1).select(*[
        (F.lit(values[c]) if c in values else F.lit(None)).cast(types[c]).alias(c) for c in dim.columns
    ])
    return row.unionByName(dim)


# Width of an id-numbering range on a timestamp: 31 days, in seconds.
DATE_RANGE = 31 * 86400.0


def build_dimension(rows: DataFrame, key: str, attrs: Mapping[str, str], order: Sequence[str],
                    id_col: str, unknown: Mapping[str, object], key_out: str | None = None,
                    existing: DataFrame | None = None, range_width: float | None = POSITION_RANGE) -> DataFrame:
    """One member per non-null ``key`` with the attributes of its first row by ``order``.

    ``attrs`` maps source column to output name.  The unknown member takes id
    1; a real key equal to its code is that member.  Other members get ids
    2, 3, ... in order of their first row (``order`` leads with a row
    position, numbered in ranges of ``range_width``).  With ``existing``, its members keep
    their ids and only new keys are numbered after its maximum id.
    """
    key_out = key_out or key
    order = as_list(order)
    unknown_code = unknown.get(key_out)
    candidates = rows.where(F.col(key).isNotNull())
    if unknown_code is not None:
        candidates = candidates.where(F.col(key) != F.lit(unknown_code))
    payload = F.struct(*[F.col(s).alias(o) for s, o in attrs.items()]) if attrs else F.struct(F.lit(0).alias("_"))
    ordering = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    members = candidates.groupBy(F.col(key).alias(key_out)).agg(
        F.min_by(payload, ordering).alias("_row"), F.min(ordering).alias("_first"))
    start = UNKNOWN_ID + 1
    if existing is not None:
        members = members.join(existing.select(F.col(key_out)), key_out, "left_anti")
        start_row = existing.agg(F.max(id_col).alias("m")).first()
        start = int(start_row["m"] or UNKNOWN_ID) + 1
    flat = members.select(key_out, *[F.col(f"_first._o{i}").alias(f"_o{i}") for i in range(len(order))],
                          *[F.col(f"_row.{o}").alias(o) for o in attrs.values()])
    # Numbering reads its input twice: the few members are stored, so the rows are read once.
    flat = stored(flat, f"members-{key_out}")
    ided = assign_ids(flat, [*[f"_o{i}" for i in range(len(order))], key_out], id_col, start=start,
                      bucket_width=range_width)
    cols = [id_col, key_out, *attrs.values()]
    dim = ided.select(*cols)
    if existing is not None:
        return existing.select(*cols).unionByName(dim)
    return with_unknown_member(dim, {id_col: UNKNOWN_ID, **unknown})


def date_dimension(rows: DataFrame, col: str, quarter: bool = False, id_col: str = "date_id",
                   key_out: str = "date_key", unknown_date: str = "1900-01-01 00:00:00") -> DataFrame:
    """Observed timestamps (not truncated, no calendar fill) with ids in ascending date order."""
    unknown_ts = F.lit(unknown_date).cast("timestamp_ntz")
    dates = (rows.select(F.col(col).cast("timestamp_ntz").alias(key_out))
             .where(F.col(key_out).isNotNull() & (F.col(key_out) != unknown_ts))
             .distinct())
    dates = stored(dates, f"members-{key_out}")
    ided = assign_ids(dates, [key_out], id_col, start=UNKNOWN_ID + 1, bucket_width=DATE_RANGE)
    spark = rows.sparkSession
    unknown_row = spark.range(1).select(F.lit(UNKNOWN_ID).cast("bigint").alias(id_col), unknown_ts.alias(key_out))
    dim = unknown_row.unionByName(ided.select(id_col, key_out))
    parts = [F.year(key_out).alias("year"), F.month(key_out).alias("month"), F.dayofmonth(key_out).alias("day")]
    if quarter:
        parts.append(F.quarter(key_out).alias("quarter"))
    return dim.select(id_col, key_out, *parts)
