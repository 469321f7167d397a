"""SQL building blocks for the operators that run without Python on the executors."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    from_json,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from feedworks.llm.corpus import temp_column_name
from feedworks.runtime import materialize


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also if ``body`` uses it for every element."""
    return transform(array(value), body)[0]


def nested_literal(value: object, data_type: str) -> Column:
    """A nested Python value as one literal, which ``lit`` would build element by element."""
    return from_json(lit(json.dumps(value)), data_type)


def words(text: Column) -> Column:
    """The runs of letters, their marks and digits of a text, in lower case."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def word_ngrams(tokens: Column, n: int) -> Column:
    """Every run of ``n`` tokens, joined by spaces."""
    count = greatest(size(tokens) - (n - 1), lit(0))
    grams = F.slice(tokens, 1, count)
    for start in range(2, n + 1):
        grams = zip_with(grams, F.slice(tokens, start, count), _join_with_space)
    return grams


def _join_with_space(left: Column, right: Column) -> Column:
    return concat(left, lit(" "), right)


@dataclass(frozen=True)
class HashBuckets:
    """A small table as a single value, in which the elements of an array can be looked up.

    A join would have to explode each array and shuffle its elements back together. The value goes
    to every task, like a broadcast, so the caller must have checked the size of the table.
    """

    stored: DataFrame
    count: int

    @classmethod
    def of(
        cls, rows: DataFrame, key: Column, entry: Column, count: int
    ) -> "HashBuckets":
        """Deal ``entry`` of every row to one of ``count`` buckets by the integer ``key``."""
        filled = rows.groupBy(pmod(key, lit(count)).alias("id")).agg(
            collect_list(entry).alias("entries")
        )
        buckets = rows.sparkSession.range(count).join(filled, "id", "left")
        in_order = sort_array(collect_list(struct("id", "entries")))["entries"]
        return cls(materialize(buckets.agg(in_order.alias("buckets"))), count)

    def with_column(
        self,
        rows: DataFrame,
        name: str,
        body: Callable[[Callable[[Column], Column]], Column],
    ) -> DataFrame:
        """``rows`` with ``body(bucket)``; ``bucket(key)`` is the entries of a bucket, or null."""
        table = temp_column_name("table")

        def using(buckets: Column) -> Column:
            return body(lambda key: buckets[pmod(key, lit(self.count)).cast("int")])

        # The table is named just once, so the projections collapse and no row ever holds a copy.
        beside_table = rows.withColumn(table, self.stored.scalar())
        return beside_table.withColumn(name, let(col(table), using)).drop(table)
