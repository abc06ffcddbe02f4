"""Training files: pick the reader by suffix, read CSV as text, null the missing-value
tokens, then give columns their types.

CSV is read with every column as text (so a stray token cannot turn a number column into
text), the tokens become null, and the types come from a given schema or from one aggregate
that finds, per column, the narrowest of int, bigint, double and date that every value
casts to. Quoted fields keep their white space and doubled quotes. Parsing runs on the
executors, split by file blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.session import path_exists
from shopcast.sources.csv_lines import null_token
from shopcast.sources.csv_records import checked_records, csv_records, fitting_records

WORKBOOK_SUFFIX = ".xlsx"
_CANDIDATES = ["int", "bigint", "double", "date"]


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file (or folder) with a header, every column as text, tokens as null.

    A line with more or fewer fields than the header fails the job.
    """
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("mode", "FAILFAST").option("columnPruning", False).csv(path))
    return raw.select(*[null_token(F.col(f"`{c}`")).alias(c) for c in raw.columns])


def infer_types(text: DataFrame) -> dict[str, str]:
    """The narrowest type every non-null value of each column casts to (text otherwise)."""
    checks = []
    for c in text.columns:
        col = F.col(f"`{c}`")
        for t in _CANDIDATES:
            checks.append(F.count_if(col.isNotNull() & col.try_cast(t).isNull()).alias(f"{c}\u0000{t}"))
    row = text.agg(*checks).first().asDict()
    types = {}
    for c in text.columns:
        types[c] = next((t for t in _CANDIDATES if row[f"{c}\u0000{t}"] == 0), "string")
    return types


def typed(text: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Cast text columns to ``schema`` (by name) or to inferred types; a value that does not fit fails."""
    types = ({f.name: f.dataType.simpleString() for f in schema.fields} if schema is not None
             else infer_types(text))
    def fitted(name: str) -> Column:
        raw = F.col(f"`{name}`")
        value = raw.try_cast(types.get(name, "string"))
        unfit = F.raise_error(F.concat(F.lit(f"column {name} holds a value of another type: "), raw))
        return F.when(raw.isNotNull() & value.isNull(), unfit).otherwise(value).alias(name)

    return text.select(*map(fitted, text.columns))


def load_training_file(spark: SparkSession, path: str, schema: T.StructType | None = None,
                       line_breaks: bool = False) -> DataFrame:
    """Load a training file: '.xlsx' (case-sensitive) goes to the workbook reader, anything
    else is CSV. Fails at once when the path does not exist.

    With ``line_breaks``, quoted fields may run over several lines; large files are still read
    in splits, twice.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"training file {path} does not exist")
    if path.endswith(WORKBOOK_SUFFIX):
        from shopcast.sources.workbooks import read_workbooks
        return read_workbooks(spark, path, schema)
    if line_breaks:
        return typed(fitting_records(*csv_records(spark, path, True)), schema)
    return typed(read_csv_text(spark, path), schema)


def load_good_rows(spark: SparkSession, path: str, schema: T.StructType, out: str,
                   line_breaks: bool = False) -> tuple[DataFrame, DataFrame]:
    """The rows of a damaged CSV file that can be trained on, and its rejected lines with their reason.

    The file is parsed once, into the folders ``rejected=false`` and ``rejected=true`` of ``out``.
    """
    checked = (checked_records(*csv_records(spark, path, line_breaks), schema)
               .withColumn("rejected", F.col("reason").isNotNull()))
    checked.write.partitionBy("rejected").parquet(out)
    found = spark.read.schema(checked.schema).parquet(out)
    return (found.where(~F.col("rejected")).drop("reason", "line", "rejected"),
            found.where("rejected").select("reason", "line"))
