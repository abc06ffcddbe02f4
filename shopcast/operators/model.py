"""Model pipelines: feature stages that are saved with the model, and the boosted-tree fit.

Two feature presets exist:

* ``ordinal8`` -- the eight integer inputs the scoring service sends (Store, weekday, Promo,
  holiday code, SchoolHoliday, Year, Month, Day). Daily rows with a Date get weekday and date
  parts from it; records without a Date are used as given.
* ``onehot`` -- every column except the target and excluded ones; Date becomes its parts and
  is dropped, nulls become zero and each text column becomes 0/1 indicators of the levels seen
  in training, dropping the smallest.

Both stages write one vector column, so the caller's own columns pass through unchanged, and
both are saved inside the fitted ``PipelineModel``: scoring repeats exactly the feature steps
of training.

Trees see at most ``MAX_BINS`` ranges of a feature, so training rows that fall into the same ranges
are alike to them. ``TreePipeline`` fits on one weighted row for each such group.
"""

from __future__ import annotations

import json
import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.functions.calendar import date_parts
from shopcast.functions.holiday import HOLIDAY_CODES, holiday_code
from shopcast.operators.features import SCORING_INPUTS, indicator_name
from shopcast.operators.running import running_totals
from shopcast.session import work_dir

# Tree settings of the training job.
N_TREES = 150
MAX_DEPTH = 8
LEARNING_RATE = 0.1
SEED = 42
MAX_BINS = 256
# Groups of alike rows whose predictions are sent to every task; more are joined by a shuffle.
SENT_GROUPS = 300_000


def as_date(column: Column, data_type: T.DataType) -> Column:
    """A DateType view of a date, timestamp or text column (text that is no date gives null)."""
    if isinstance(data_type, T.DateType):
        return column
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(column)
    return column.cast("string").try_cast("date")


class ScoringInputs(Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """The eight scoring inputs as one vector column.

    With a date column present, weekday (Monday 0), Year, Month and Day come from it and any
    given ones are ignored. A text holiday column is coded with ``holidayCodes`` (stripped,
    case kept, unknown as 0); an integer one is taken as already coded. Every missing input
    is 0. Each of ``blankCols`` also gets a place in the vector that is 1 where it is missing, so
    that a model can tell a missing value from every number.
    """

    dateCol = Param(Params._dummy(), "dateCol", "date column to derive calendar parts from",
                    typeConverter=TypeConverters.toString)
    holidayCodes = Param(Params._dummy(), "holidayCodes", "JSON object: holiday text -> code",
                         typeConverter=TypeConverters.toString)
    inputCols = Param(Params._dummy(), "inputCols", "model inputs in vector order",
                      typeConverter=TypeConverters.toListString)
    blankCols = Param(Params._dummy(), "blankCols", "inputs whose missing values mean something",
                      typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, dateCol: str = "Date", holidayCodes: str | None = None,
                 inputCols: list[str] | None = None, blankCols: list[str] | None = None, outputCol: str = "features"):
        super().__init__()
        self._setDefault(dateCol="Date", holidayCodes=json.dumps(HOLIDAY_CODES),
                         inputCols=list(SCORING_INPUTS), blankCols=[], outputCol="features")
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def input_columns(self, df: DataFrame) -> dict[str, Column]:
        """Integer input columns (nulls as 0) by name, before assembling."""
        types = {f.name: f.dataType for f in df.schema.fields}
        date = self.getOrDefault(self.dateCol)
        codes = json.loads(self.getOrDefault(self.holidayCodes))

        def given(name: str) -> Column:
            if name not in types:
                raise ValueError(f"scoring input {name!r} is missing")
            return F.col(f"`{name}`").cast("int")

        cols: dict[str, Column] = {}
        parts = date_parts(as_date(F.col(f"`{date}`"), types[date])) if date in types else {}
        for name in self.getOrDefault(self.inputCols):
            if name in parts:
                c = parts[name]
            elif name == "StateHoliday" and isinstance(types.get(name), T.StringType):
                c = holiday_code(F.col(f"`{name}`"), codes)
            else:
                c = given(name)
            cols[name] = F.coalesce(c, F.lit(0))
        return cols

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.input_columns(df)
        blanks = [F.col(f"`{name}`").isNull() for name in self.getOrDefault(self.blankCols)]
        vector = array_to_vector(F.array(*[c.cast("double") for c in [*cols.values(), *blanks]]))
        return df.withColumn(self.getOutputCol(), vector)


class OneHotFeatures(Estimator, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the training feature layout: plain columns and the sorted levels of text columns."""

    dateCol = Param(Params._dummy(), "dateCol", "date column turned into calendar parts",
                    typeConverter=TypeConverters.toString)
    excludeCols = Param(Params._dummy(), "excludeCols", "columns that are not features",
                        typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, dateCol: str = "Date", excludeCols: list[str] | None = None,
                 outputCol: str = "features"):
        super().__init__()
        self._setDefault(dateCol="Date", excludeCols=["Sales", "Customers"], outputCol="features")
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> "OneHotFeaturesModel":
        date = self.getOrDefault(self.dateCol)
        exclude = set(self.getOrDefault(self.excludeCols))
        base = with_calendar(df, date)
        fields = [f for f in base.schema.fields if f.name not in exclude and f.name != date]
        text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
        plain = [f.name for f in fields if f.name not in text]
        levels = learn_levels(base, text)
        model = OneHotFeaturesModel(dateCol=date, plainCols=plain,
                                    levels=json.dumps(levels), outputCol=self.getOutputCol())
        return model


class OneHotFeaturesModel(Model, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Applies a learned layout: plain columns, then one 0/1 per kept level, as a vector.

    A level unseen in training encodes as all zeros.
    """

    dateCol = Param(Params._dummy(), "dateCol", "date column", typeConverter=TypeConverters.toString)
    plainCols = Param(Params._dummy(), "plainCols", "numeric feature columns",
                      typeConverter=TypeConverters.toListString)
    levels = Param(Params._dummy(), "levels", "JSON object: text column -> sorted levels",
                   typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, dateCol: str = "Date", plainCols: list[str] | None = None,
                 levels: str | None = None, outputCol: str = "features"):
        super().__init__()
        self._setDefault(dateCol="Date", plainCols=[], levels="{}", outputCol="features")
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def feature_names(self) -> list[str]:
        plain = self.getOrDefault(self.plainCols)
        taken = {c.lower() for c in plain}
        names = list(plain)
        for column, levels in json.loads(self.getOrDefault(self.levels)).items():
            names += [indicator_name(column, level, taken) for level in levels[1:]]
        return names

    def vector(self, df: DataFrame) -> Column:
        """The feature vector, computed from the caller's columns without changing them."""
        types = {f.name: f.dataType for f in df.schema.fields}
        date = self.getOrDefault(self.dateCol)
        parts = date_parts(as_date(F.col(f"`{date}`"), types[date])) if date in types else {}
        plain = self.getOrDefault(self.plainCols)
        missing = [c for c in plain if c not in parts and c not in types]
        if missing:
            raise ValueError(f"feature columns {missing} are missing")
        cols, indicators = [], []  # one expression for each text column, however many levels it has
        for c in plain:
            value = (parts[c] if c in parts else F.col(f"`{c}`")).cast("double")
            cols.append(F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0)))
        for column, levels in json.loads(self.getOrDefault(self.levels)).items():
            text = F.col(f"`{column}`").cast("string") if column in types else F.lit(None)
            indicators.append(level_indicators(F.coalesce(text, F.lit("0")), levels[1:]))
        return array_to_vector(F.concat(F.array(*cols).cast("array<double>"), *indicators))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), self.vector(df))


def level_indicators(value: Column, levels: list[str]) -> Column:
    """An array with 1 at the place of the level that ``value`` equals and 0 elsewhere."""
    known = F.from_json(F.lit(json.dumps(levels)), "array<string>")
    return F.transform(known, lambda level: (level == value).cast("double"))


def with_calendar(df: DataFrame, date: str) -> DataFrame:
    """Year, Month, Day and DayOfWeek (Monday 0, replacing a given one) from the date column."""
    if date not in df.columns:
        return df
    dtype = df.schema[date].dataType
    return df.withColumns(date_parts(as_date(F.col(f"`{date}`"), dtype)))


def learn_levels(df: DataFrame, text: list[str]) -> dict[str, list[str]]:
    """Sorted distinct levels (null as '0') of every text column, from one aggregate.

    The columns are unpivoted into (column, level) pairs and de-duplicated map-side, so the
    result is one row per level. The levels are part of the model, so they come to the driver.
    """
    if not text:
        return {}
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.coalesce(F.col(f"`{c}`"), F.lit("0")).alias("v"))
                      for c in text])
    levels = df.select(F.inline(pairs)).distinct()
    out = {c: [] for c in text}
    for r in levels.collect():
        out[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in out.items()}


class FeatureRanges(Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces features of many values, in the vector column, by the number of the range they fall into."""

    starts = Param(Params._dummy(), "starts", "JSON object: place in the vector -> where its ranges but the first start",
                   typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, starts: str | None = None, outputCol: str = "features"):
        super().__init__()
        self._setDefault(starts="{}", outputCol="features")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, df: DataFrame) -> DataFrame:
        starts = {int(place): found for place, found in json.loads(self.getOrDefault(self.starts)).items()}
        if not starts:
            return df
        out, last = self.getOutputCol(), max(starts)
        values = {i: f"_value{i}" for i in starts}
        ranges = Bucketizer(splitsArray=[[-math.inf, *found, math.inf] for found in starts.values()],
                            inputCols=list(values.values()), outputCols=[f"_range{i}" for i in starts], handleInvalid="keep")
        df = df.withColumn("_values", vector_to_array(out))
        df = ranges.transform(df.withColumns({name: F.col("_values")[i] for i, name in values.items()}))
        upto_last = F.array(*[F.col(f"_range{i}") if i in starts else F.col("_values")[i] for i in range(last + 1)])
        others = F.slice("_values", last + 2, F.size("_values"))
        return (df.withColumn(out, array_to_vector(F.concat(upto_last, others)))
                .drop("_values", *values.values(), *[f"_range{i}" for i in starts]))


def learn_ranges(df: DataFrame, features: str = "features") -> FeatureRanges:
    """Up to ``MAX_BINS`` ranges with about equally many rows for each feature that has more values than that."""
    counts = (df.select(F.posexplode(vector_to_array(features)).alias("place", "value"))
              .groupBy("place", "value").agg(F.count(F.lit(1)).alias("n")).persist())
    sizes = counts.groupBy("place").agg(F.count(F.lit(1)).alias("n_values"), F.sum("n").alias("total"))
    many = {r["place"]: r["total"] for r in sizes.where(F.col("n_values") > MAX_BINS).collect()}
    starts = {}
    if many:
        upto = running_totals(counts.where(F.col("place").isin(list(many))), ["place"], "value", ["n"], ["value"])
        total = F.element_at(F.create_map(*[F.lit(x) for pair in many.items() for x in pair]), F.col("place"))
        ranges = upto.groupBy("place", F.ceil(F.col("upto_n") * MAX_BINS / total).alias("range")).agg(F.min("value").alias("start"))
        for r in ranges.orderBy("place", "start").collect():  # at most MAX_BINS for each feature
            starts.setdefault(r["place"], []).append(r["start"])
    counts.unpersist()
    return FeatureRanges(starts=json.dumps({place: found[1:] for place, found in starts.items()}), outputCol=features)


def alike_rows(df: DataFrame, features: str, label: str) -> DataFrame:
    """One row for all rows with equal features: their number as ``_weight`` and their mean label.

    Splits and leaves of squared-error trees depend on nothing else. The rows are dealt evenly over all cores.
    """
    groups = df.groupBy(vector_to_array(features).alias("_values")).agg(
        F.count(F.lit(1)).cast("double").alias("_weight"), F.avg(label).alias(label))
    return (groups.select(array_to_vector("_values").alias(features), "_weight", label)
            .repartition(df.sparkSession.sparkContext.defaultParallelism))


class TreePipeline(Pipeline):
    """A feature stage and boosted trees, which are fitted on groups of rows that are alike to them.

    There are no more groups than combinations of feature ranges, so the time of the many passes that
    trees need hardly grows with the number of stores or repeated rows.
    """

    def _fit(self, df: DataFrame) -> PipelineModel:
        stage, trees = self.getStages()
        stage = stage.fit(df) if isinstance(stage, Estimator) else stage
        features, label = trees.getFeaturesCol(), trees.getLabelCol()
        rows = stage.transform(df).select(features, label)
        ranges = learn_ranges(rows, features)
        groups = alike_rows(ranges.transform(rows), features, label).persist()
        model = trees.copy({trees.weightCol: "_weight"}).fit(groups)
        groups.unpersist()
        return PipelineModel([stage, ranges, model])


def boosted_trees(n_trees: int = N_TREES, max_depth: int = MAX_DEPTH,
                  learning_rate: float = LEARNING_RATE, seed: int = SEED, label: str = "label",
                  features: str = "features", prediction: str = "prediction") -> GBTRegressor:
    """Squared-error gradient-boosted regression trees.

    MLlib fits each tree after the first to the loss gradient 2 * (y - p) and gives the first
    tree weight 1, so a step size of learning_rate / 2 moves predictions by learning_rate times
    the residual, the usual meaning of the learning rate.
    """
    return GBTRegressor(featuresCol=features, labelCol=label, predictionCol=prediction,
                        lossType="squared", maxIter=n_trees, maxDepth=max_depth,
                        stepSize=learning_rate / 2.0, maxBins=MAX_BINS, seed=seed,
                        subsamplingRate=1.0, featureSubsetStrategy="all",
                        cacheNodeIds=False, checkpointInterval=10)


def scoring_pipeline(blanks: list[str] | None = None, **tree_settings) -> Pipeline:
    """The ordinal8 preset: scoring inputs, then boosted trees on Sales; ``blanks`` as in ``ScoringInputs``."""
    return TreePipeline(stages=[ScoringInputs(blankCols=blanks or None), boosted_trees(label="_label", **tree_settings)])


def onehot_pipeline(exclude: list[str] | None = None, target: str = "Sales", **tree_settings) -> Pipeline:
    """The onehot preset: every column but the target, its label and ``exclude`` as features."""
    excluded = list(dict.fromkeys([*(exclude if exclude is not None else ["Customers"]), target, "_label"]))
    return TreePipeline(stages=[OneHotFeatures(excludeCols=excluded),
                                boosted_trees(label="_label", **tree_settings)])


def with_label(df: DataFrame, target: str = "Sales") -> DataFrame:
    """The double label the trees fit: the target with null as 0."""
    return df.withColumn("_label", F.coalesce(F.col(f"`{target}`").cast("double"), F.lit(0.0)))


def predict(model: PipelineModel, df: DataFrame, out: str = "predicted_sales") -> DataFrame:
    """The input rows and columns with one prediction column added; nothing is shuffled."""
    features = model.stages[0].getOutputCol()
    gbt = model.stages[-1]
    scored = model.transform(df)
    return scored.withColumnRenamed(gbt.getPredictionCol(), out).drop(features)


def predict_alike(model: PipelineModel, df: DataFrame, out: str = "predicted_sales") -> DataFrame:
    """``predict`` for many rows: the trees see rows that are alike to them only once.

    ``df`` is read twice, so it should be a table that is written down or cached.
    """
    *stages, trees = model.stages
    features = stages[0].getOutputCol()
    rows = PipelineModel(stages).transform(df).withColumn("_inputs", vector_to_array(features)).drop(features)
    groups = rows.select("_inputs").distinct().withColumn(features, array_to_vector("_inputs"))
    work_dir(df.sparkSession)
    known = trees.transform(groups).select("_inputs", F.col(trees.getPredictionCol()).alias(out)).checkpoint()
    known = F.broadcast(known) if known.count() <= SENT_GROUPS else known
    return rows.join(known, "_inputs", "left").drop("_inputs")


def predict_days(model: PipelineModel, df: DataFrame, out: str = "predicted_sales") -> DataFrame:
    """``predict`` for rows straight from a table, which are first dealt evenly over all cores.

    A few files, or a few parts of them, may hold all rows asked for, such as the newest days. With the
    eight scoring inputs, many days are alike; with a feature for each level of a text column, few are.
    """
    alike = isinstance(model.stages[0], ScoringInputs)
    return (predict_alike if alike else predict)(model, spread(df), out)


def spread(df: DataFrame) -> DataFrame:
    """The same rows in equal parts, four for each core."""
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism)


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)
