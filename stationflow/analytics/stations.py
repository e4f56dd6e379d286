"""Station metadata: names, positions and racks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, to_date, when

from stationflow.feed.decode import observations
from stationflow.functions.geo import is_position, point
from stationflow.functions.parsing import parse_degrees
from stationflow.functions.times import from_seconds, ymd_text
from stationflow.operators.sequences import runs, with_running_totals
from stationflow.operators.spatial import join_within
from stationflow.storage.scratch import materialize

ATTRIBUTES = ["stt_nm", "tot_rack_cnt", "stt_lttd", "stt_lgtd"]


def with_coordinates(df: DataFrame) -> DataFrame:
    """Add ``lttd`` and ``lgtd`` as exact decimals. Both are null unless the raw strings form a valid position."""
    parsed = df.withColumns(
        {"lttd": parse_degrees("stt_lttd"), "lgtd": parse_degrees("stt_lgtd")}
    )
    is_valid = is_position("lttd", "lgtd")
    return parsed.withColumns(
        {axis: when(is_valid, col(axis)) for axis in ("lttd", "lgtd")}
    )


def directory(history: DataFrame) -> DataFrame:
    """Return every station in the lake with its latest name, latest valid position, and first and last poll times.

    Rows are first aggregated to the few distinct name and position combinations per station, so only those
    need parsing.
    """
    distinct_attributes = history.groupBy(
        "stt_id", "stt_nm", "stt_lttd", "stt_lgtd"
    ).agg(F.min("crt_dttm").alias("since"), F.max("crt_dttm").alias("until"))
    per_station = with_coordinates(distinct_attributes).groupBy("stt_id")
    latest = per_station.agg(
        expr("max(struct(until, stt_nm)) FILTER (WHERE stt_nm IS NOT NULL) AS named"),
        expr(
            "max(struct(until, lttd, lgtd)) FILTER (WHERE lttd IS NOT NULL) AS placed"
        ),
        F.min("since").alias("first_dttm"),
        F.max("until").alias("last_dttm"),
    )
    return latest.selectExpr(
        "stt_id",
        "named.stt_nm",
        "double(placed.lttd) AS lttd",
        "double(placed.lgtd) AS lgtd",
        "first_dttm",
        "last_dttm",
    )


def sites(history: DataFrame) -> DataFrame:
    """Return ``stt_id`` and ``site`` (its coordinates) for every station with a valid position.

    Distance joins operate on sites, so distances are computed only once for colocated stations.
    The result is materialized eagerly because every caller reads it several times.
    """
    return materialize(
        sites_from_directory(
            directory(history.withColumn("stt_nm", lit(None).cast("string")))
        )
    )


def sites_from_directory(station_directory: DataFrame) -> DataFrame:
    """Derive `sites` from a stored `directory`, avoiding a scan of the lake."""
    return station_directory.filter("lttd IS NOT NULL").select(
        "stt_id", point("lttd", "lgtd").alias("site")
    )


def nearby_sites(station_sites: DataFrame, radius_m: float) -> DataFrame:
    """Pair each ``site`` from `sites` with every ``near_site`` within ``radius_m``, including itself.

    ``stations`` is the number of stations at ``near_site``.
    """
    site_counts = station_sites.groupBy("site").agg(count("*").alias("stations"))
    candidates = site_counts.withColumnRenamed("site", "near_site")
    return join_within(
        site_counts.select("site"), "site", candidates, "near_site", radius_m
    )


def attribute_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per change to a station's name, rack count or position.

    Observations missing any of these attributes neither start nor end a version.
    """
    parsed = with_coordinates(observations(messages, ATTRIBUTES))
    complete = parsed.dropna(subset=["stt_nm", "tot_rack_cnt", "lttd"])
    versions = materialize(
        runs(complete, ["stt_id"], ATTRIBUTES).withColumnRenamed("first_at", "at")
    )
    return with_running_totals(versions, ["stt_id"], {"version_no": "1"}).select(
        "stt_id",
        col("version_no").cast("int"),
        *ATTRIBUTES,
        from_seconds("at").alias("valid_from"),
        from_seconds("next_at").alias("valid_to"),
        expr("row_cnt AS observation_cnt"),
    )


def rack_occupancy(messages: DataFrame) -> DataFrame:
    """Compute daily rack occupancy per station, and how often the racks were empty or at or above capacity."""
    valid_observations = observations(messages, ["tot_rack_cnt", "tot_prk_cnt"]).filter(
        "tot_rack_cnt > 0 AND tot_prk_cnt >= 0"
    )
    daily = valid_observations.groupBy("stt_id", to_date("crt_dttm").alias("ymd")).agg(
        expr("count(*) AS observation_cnt"),
        expr("avg(tot_prk_cnt / tot_rack_cnt) AS mean_fill"),
        expr("max(tot_prk_cnt / tot_rack_cnt) AS max_fill"),
        expr("count_if(tot_prk_cnt = 0) AS empty_cnt"),
        expr("count_if(tot_prk_cnt >= tot_rack_cnt) AS full_cnt"),
    )
    return daily.withColumn("ymd", ymd_text("ymd"))
