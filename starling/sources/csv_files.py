"""The project's CSV outputs: a header with a space after each comma, then rows.

Rows are joined by commas with no quoting and no spaces, IDs written intact.
Each export is one file, as its consumers expect; the rows are formatted and
(for the similar pairs) sorted in parallel, and only the final write of the
already-formatted lines runs in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.columns import shortest_double_text
from starling.operators.ids import dense_rank_by
from starling.session import materialize

SIMILAR_PAIRS_HEADER = "business_id_1, business_id_2, similarity"
PREDICTIONS_HEADER = "user_id, business_id, prediction"


SIMILAR_PAIRS_SCHEMA = "business_id_1 string, business_id_2 string, similarity double"


def read_similar_pairs(spark, path: str) -> DataFrame:
    """Read a similar-pairs CSV file (such as a ground-truth file); its header is skipped."""
    return spark.read.schema(SIMILAR_PAIRS_SCHEMA).option("header", True).option("quote", "").csv(path)


def similar_pairs_lines(pairs: DataFrame) -> DataFrame:
    """(line_no, line): the header, then pairs in code-point order of both IDs."""
    key = ["business_id_1", "business_id_2"]
    numbered = dense_rank_by(pairs.select(*key), key, "_k").join(pairs, key)
    body = numbered.select(
        (F.col("_k") + 1).alias("line_no"),
        F.concat_ws(",", *key, shortest_double_text(F.col("similarity"))).alias("line"),
    )
    header = pairs.sparkSession.createDataFrame([(1, SIMILAR_PAIRS_HEADER)], "line_no long, line string")
    return header.unionByName(body)


def prediction_lines(predictions: DataFrame) -> DataFrame:
    """(_part, line): the header (part 0), then one line per target (part 1)."""
    body = predictions.select(
        F.lit(1).alias("_part"),
        F.concat_ws(",", "user_id", "business_id", shortest_double_text(F.col("prediction"))).alias("line"),
    )
    header = predictions.sparkSession.createDataFrame([(0, PREDICTIONS_HEADER)], "_part int, line string")
    return header.unionByName(body)


def write_single_text_file(lines: DataFrame, out_dir: str, order_col: str) -> str:
    """Write ``lines.line`` in ``order_col`` order as one text file in a new folder.

    ``lines`` must be materialised, so that the one writing task only reads finished
    lines. It sorts them itself (spilling to disk when needed); the folder must not exist yet, so nothing is overwritten.
    """
    single = lines.coalesce(1).sortWithinPartitions(order_col)
    single.select("line").write.mode("errorifexists").text(out_dir)
    return out_dir


def write_similar_pairs_csv(pairs: DataFrame, out_dir: str) -> DataFrame:
    """Write the similar-pairs CSV file; return its numbered lines. ``pairs`` is read twice."""
    lines = materialize(similar_pairs_lines(pairs))
    write_single_text_file(lines, out_dir, "line_no")
    return lines


def write_predictions_csv(predictions: DataFrame, out_dir: str) -> DataFrame:
    """Write the predictions CSV file (header first); return its lines as read back."""
    write_single_text_file(materialize(prediction_lines(predictions)), out_dir, "_part")
    return predictions.sparkSession.read.text(out_dir).withColumnRenamed("value", "line")
