"""Joins with keys that may hold a large share of all rows.

Crowded keys are found by counts that Spark sums before it moves rows.  They
are remembered as codes from a fixed range, so their list stays small enough
to broadcast whatever the number of keys.  Another key with the same code is
treated as crowded too, which costs a little work and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Codes that keys are mapped to; the broadcast list holds at most one row for each.
CODES = 1 << 16
#: Tasks that the rows of a crowded key are spread over.
SALTS = 64
#: Rows from which a key is crowded.
CROWDED = 1000


def key_code(key: str) -> Column:
    """The code of a key."""
    return F.pmod(F.xxhash64(key), F.lit(CODES)).cast("int").alias("_code")


def crowded_codes(rows: DataFrame, key: str, limit: int = CROWDED) -> DataFrame:
    """The distinct codes (_code) of the keys with more than ``limit`` rows: at most ``CODES`` rows."""
    return rows.groupBy(key).agg(F.count("*").alias("_rows")).where(F.col("_rows") > limit).select(key_code(key)).distinct()


def spread_join(rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner", limit: int = CROWDED) -> DataFrame:
    """``rows`` joined with ``table``, which has each ``key`` once; a crowded key's rows go to many tasks.

    ``spread_by`` is a column of ``rows`` that differs between the rows of a
    crowded key; its hash deals them out, so a repeated task deals them alike.
    """
    crowded = crowded_codes(rows, key, limit)
    if crowded.isEmpty():
        return rows.join(table, key, how)
    codes = F.broadcast(crowded.withColumn("_crowded", F.lit(True)))
    salt = F.when(F.col("_crowded"), F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int")).otherwise(0)
    salts = F.when(F.col("_crowded"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    left = rows.withColumn("_code", key_code(key)).join(codes, "_code", "left").withColumn("_salt", salt).drop("_code", "_crowded")
    right = table.withColumn("_code", key_code(key)).join(codes, "_code", "left").withColumn("_salt", F.explode(salts)).drop("_code", "_crowded")
    return left.join(right, [key, "_salt"], how).drop("_salt")


#: Words of 64 bits in a membership filter, one broadcast row each.
FILTER_WORDS = 1 << 19


def possible_members(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` may be in ``table``: all that are, and few others while ``table`` has under about ten million keys.

    The filter has a fixed size, whatever the number of keys.  It only spares
    a join that follows the moving of rows that match nothing.
    """
    bit = F.expr(f"shiftleft(1L, CAST(pmod(shiftrightunsigned(xxhash64(`{key}`), 32), 64) AS INT))")
    word = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS)).cast("int").alias("_word")
    words = table.select(word, bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return rows.withColumn("_word", word).join(F.broadcast(words), "_word").where(F.col("_bits").bitwiseAND(bit) != 0).drop("_word", "_bits")
