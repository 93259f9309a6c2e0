"""Dense integer encoding of location and city ids. The mappings grow with the data, so they stay in DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from panelcast.operators.lookups import CityLookup
from panelcast.operators.ranking import add_row_number

ID_KEY = ["id_kind", "id_value"]


def fit_id_codes(panel: DataFrame) -> DataFrame:
    """Assign a zero-based ``code`` in id order within each ``id_kind``, and add that kind's code count."""
    codes = add_row_number(
        _first_seen_dates(panel).select(*ID_KEY), ["id_value"], "code", per="id_kind"
    )
    return codes.join(_count_codes_by_kind(codes), "id_kind")


def extend_id_codes(codes: DataFrame, panel: DataFrame) -> DataFrame:
    """Append unseen ids from ``panel`` to ``codes``, flagged ``is_new`` and given the next codes in first-seen order."""
    unseen_ids = _first_seen_dates(panel).join(codes, ID_KEY, "left_anti")
    new_codes = (
        add_row_number(unseen_ids, ["first_date", "id_value"], "arrival", per="id_kind")
        .join(_count_codes_by_kind(codes), "id_kind", "left")
        .selectExpr(*ID_KEY, "coalesce(n_codes, 0) + arrival AS code", "true AS is_new")
    )
    return codes.selectExpr(*ID_KEY, "code", "false AS is_new").unionByName(new_codes)


def apply_id_codes(panel: DataFrame, codes: DataFrame) -> DataFrame:
    """Add location and city codes to ``panel``, and flag ids that are not in ``codes``."""
    extended_codes = extend_id_codes(codes, panel)

    def build_lookup(kind: str, code_col: str) -> DataFrame:
        kind_codes = extended_codes.filter(col("id_kind") == kind)
        return kind_codes.selectExpr(
            f"id_value AS {kind}_id", f"code AS {code_col}", f"is_new AS is_new_{kind}"
        )

    with_location_codes = panel.join(
        build_lookup("location", "loc_code"), "location_id", "left"
    )
    return (
        CityLookup(build_lookup("city", "city_code"))
        .attach(with_location_codes)
        .fillna(False, ["is_new_location", "is_new_city"])
    )


def _first_seen_dates(panel: DataFrame) -> DataFrame:
    ids = panel.selectExpr(
        "obs_date",
        "stack(2, 'location', location_id, 'city', city_id) AS (id_kind, id_value)",
    )
    return (
        ids.filter("id_value IS NOT NULL")
        .groupBy(*ID_KEY)
        .agg(F.min("obs_date").alias("first_date"))
    )


def _count_codes_by_kind(codes: DataFrame) -> DataFrame:
    """Count the codes per ``id_kind``. The result has one row per kind, so it is safe to broadcast."""
    return broadcast(codes.groupBy("id_kind").agg(expr("count(*) AS n_codes")))
