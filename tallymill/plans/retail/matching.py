"""Entity resolution for cities and customers across the two retail databases.

Input IDs are unique across both databases: even for sales, odd for the customer database. Each
rule returns edges (``node``, ``parent``) between IDs, a few per row rather than all pairs. Unless
``merge_repeats`` is set, each database is assumed to be free of duplicates, and a row is matched
only if it has exactly one counterpart in the other database.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallymill.functions.columns import strip_accents
from tallymill.operators.components import build_shared_value_edges
from tallymill.operators.joins import lookup_join, union_all

# Values that clerks enter when the customer's name is unknown.
PLACEHOLDER_NAMES = ("walk-in",)


def same_cities(cities: DataFrame, merge_repeats: bool) -> DataFrame:
    """Match cities on name and state, ignoring case, spacing and accents.

    A missing state is imputed from cities with the same name, if their known states all agree.
    """
    normalized = cities.select(
        "city_id",
        strip_accents("city_name").alias("name"),
        strip_accents("state").alias("state"),
    ).dropna(subset="name")
    unique_state = F.when(F.min("state") == F.max("state"), F.min("state")).alias(
        "only_state"
    )
    match_keys = lookup_join(
        normalized, normalized.groupBy("name").agg(unique_state), "name"
    ).select(
        "city_id",
        _to_json_key("name", F.coalesce("state", "only_state")).alias("place"),
    )
    if merge_repeats:
        return build_shared_value_edges(match_keys, "city_id", ["place"])
    return _find_one_to_one_matches(match_keys.groupBy("place"), "city_id", F.lit(True))


def same_customers(customers: DataFrame, merge_repeats: bool) -> DataFrame:
    """Match customers on name plus either city or first order date.

    Two records match if each database has exactly one with that name and city, or that name and
    first order date, and their dates, if known, are at most a day apart. ``merge_repeats`` also
    matches any records with the same name and city whose dates are non-null and at most a day
    apart. A shared name alone is not a match.
    """
    has_dates = "first_order_date" in customers.columns
    day = F.unix_date("first_order_date") if has_dates else F.lit(None).cast("int")
    normalized = customers.select(
        "customer_id",
        "city_id",
        strip_accents("customer_name").alias("name"),
        day.alias("day"),
    ).filter(~F.col("name").isin(*PLACEHOLDER_NAMES))
    dates_match = F.coalesce(F.max("day") - F.min("day") <= 1, F.lit(True))
    edges = [
        _find_one_to_one_matches(
            normalized.dropna(subset=match_col).groupBy("name", match_col),
            "customer_id",
            dates_match,
        )
        for match_col in ("city_id", "day")
    ]
    if merge_repeats:
        # Emit a match key for each row's day and the next, so rows one day apart share a key.
        match_keys = F.array(
            *(
                _to_json_key("name", "city_id", F.col("day") + offset)
                for offset in (0, 1)
            )
        )
        exploded = normalized.dropna().select(
            "customer_id", F.explode(match_keys).alias("claim")
        )
        edges.append(build_shared_value_edges(exploded, "customer_id", ["claim"]))
    return union_all(edges)


def _find_one_to_one_matches(
    candidates: GroupedData, id_col: str, condition: Column
) -> DataFrame:
    is_pair = (F.count("*") == 2) & (F.sum(F.col(id_col) % 2) == 1) & condition
    endpoints = F.max(id_col).alias("node"), F.min(id_col).alias("parent")
    return (
        candidates.agg(*endpoints, is_pair.alias("is_pair"))
        .filter("is_pair")
        .select("node", "parent")
    )


def _to_json_key(*columns: Column | str) -> Column:
    return F.to_json(F.struct(*columns))
