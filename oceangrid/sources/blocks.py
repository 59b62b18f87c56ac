"""Dense array blocks to cell rows.

A block holds a 4-D array (t, k, j, i) as little-endian 4-byte floats, last
axis fastest. Decoding stays inside the JVM: each position's four bytes are
read with substring, reordered to big-endian hex, and the IEEE-754 single
precision fields (sign, exponent, mantissa) are turned into the value with
exact double arithmetic. No Python runs per value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def float32_le_at(values: Column, pos: Column) -> Column:
    """The 4-byte little-endian float at 0-based position `pos` of a binary column."""
    h = F.hex(values.substr(pos * 4 + 1, F.lit(4)))
    be = F.concat(F.substring(h, 7, 2), F.substring(h, 5, 2), F.substring(h, 3, 2), F.substring(h, 1, 2))
    bits = F.conv(be, 16, 10).cast("bigint")
    sign = F.when(F.shiftright(bits, 31) == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    exponent = F.shiftright(bits, 23).bitwiseAND(255)
    mantissa = bits.bitwiseAND(8388607).cast("double")
    normal = (mantissa + 8388608.0) * F.pow(F.lit(2.0), (exponent - 150).cast("double"))
    subnormal = mantissa * F.pow(F.lit(2.0), F.lit(-149.0))
    special = F.when(mantissa == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan")))
    magnitude = (F.when(exponent == 255, special).when(exponent == 0, subnormal).otherwise(normal))
    return (sign * magnitude).cast("float")


def blocks_to_cells(blocks: DataFrame) -> DataFrame:
    """One row per block and value position with its (t, k, j, i) index; NaN
    and the block's fill value become NULL. A block whose byte length does not
    match its shape raises an error."""
    s0, s1, s2, s3 = (F.col(c) for c in ("shape_t", "shape_k", "shape_j", "shape_i"))
    n = s0 * s1 * s2 * s3
    checked = blocks.withColumn("_n", F.when(F.octet_length("values") == n * 4, n).otherwise(
        F.raise_error(F.concat(F.lit("block length does not match its shape: "),
                               F.col("run_name"), F.lit(" "), F.col("variable")))))
    cells = checked.select("run_name", "variable", "origin_t", "origin_k", "origin_j", "origin_i",
                           "shape_k", "shape_j", "shape_i", "values", "fill_value",
                           F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("p"))
    p = F.col("p")
    x = float32_le_at(F.col("values"), p)
    value = F.when(F.isnan(x) | (x == F.col("fill_value")), F.lit(None).cast("float")).otherwise(x)
    sjk = F.col("shape_j") * F.col("shape_i")
    return cells.select(
        "run_name", "variable",
        (F.col("origin_t") + F.floor(p / (F.col("shape_k") * sjk))).cast("int").alias("t"),
        (F.col("origin_k") + F.pmod(F.floor(p / sjk), F.col("shape_k"))).cast("int").alias("k"),
        (F.col("origin_j") + F.pmod(F.floor(p / F.col("shape_i")), F.col("shape_j"))).cast("int").alias("j"),
        (F.col("origin_i") + F.pmod(p, F.col("shape_i"))).cast("int").alias("i"),
        value.alias("value"))
