"""What the loads can't use in the raw tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.plans import aviation as av
from tidepool.plans import rental as rt

#: The columns of each raw table that a load reads as dates or numbers, with the rule that it uses.
CASTS: dict[str, dict[str, Callable[[str], Column]]] = {
    "movements_2021": av.MOVEMENT_CASTS,
    "movements_2022": av.MOVEMENT_CASTS,
    "airport_details": av.AIRPORT_CASTS,
    "rental_listings": rt.LISTING_CASTS,
    "state_georef": rt.STATE_CASTS,
}


def unusable_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every text that its load's own rule gives no date or number for, exactly as found, with the number of
    rows that hold it: table_name, column_name, value, n_rows. Each table is read once for all its columns."""
    def of(name: str, table: DataFrame) -> DataFrame:
        values = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), cast(c).isNull().alias("unusable")) for c, cast in CASTS[name].items()]
        return (table.select(F.inline(F.array(*values))).where("value IS NOT NULL AND unusable")
                .select(F.lit(name).alias("table_name"), "column_name", "value"))
    found = reduce(DataFrame.unionAll, [of(name, table) for name, table in tables.items()])
    return found.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


# ------------------------------------------------------------------ DuckDB SQL

def _rejects_sql(table: str, column: str) -> str:
    usable = f"regexp_matches(trim({column}), {av._DECIMAL})"
    if column == "fecha":
        usable = f"regexp_matches({column}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') AND try_strptime({column}, '%d/%m/%Y') IS NOT NULL"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, COUNT(*) AS n_rows "
            f"FROM {table} WHERE {column} IS NOT NULL AND NOT ({usable}) GROUP BY {column}")


#: Holds for numbers that fit the columns' types.
UNUSABLE_VALUES_SQL = " UNION ALL ".join(_rejects_sql(table, column) for table, casts in CASTS.items() for column in casts)
