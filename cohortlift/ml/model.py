"""The propensity model: fitted preprocessing plus a class-balanced boosted-tree
classifier, as one MLlib ``PipelineModel`` that saves and loads as a unit.

Stages:

1. ``SQLTransformer`` holding the fitted fill values as SQL: NaN/NULL numeric values
   take the training median, NULL/'' categories take the training mode;
2. a ``StringIndexerModel`` for each category's training vocabulary and ``OneHotEncoder``: each
   category becomes one 0/1 slot per training value (unseen values give all zeros);
3. ``VectorAssembler`` of those slots, numeric first, in training order;
4. ``GBTClassifier`` trained with ``n / (2 * n_class)`` row weights, by the faster fit of
   :mod:`cohortlift.ml.boosting`.

No Python UDF is involved in scoring: preprocessing and trees run in the JVM.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.functions.scalar import round4
from cohortlift.session import active_session
from cohortlift.columns import DEFAULT_COLUMNS, CohortColumns, FeatureRoles, check_scoring_columns
from cohortlift.ml.boosting import BoostedTrees
from cohortlift.ml.prep import FillValues, fit_fill_values
from cohortlift.operators.sampling import balanced_weights

MODEL_NAME = "Spark MLlib GBTClassifier"
_FEATURES = "__features"
_WEIGHT = "__weight"
#: Training rows of a partition: fewer aren't worth a task of their own, more take too much memory.
FEWEST_ROWS, MOST_ROWS = 10_000, 500_000


@dataclass(frozen=True)
class ModelSettings:
    """Boosting settings.  ``max_depth`` 5 allows 32 leaves, close to a 31-leaf cap.

    ``fit_rows`` bounds the training rows that the model learns from, to about so
    many, chosen by a hash of the row; None takes all.
    """

    num_trees: int = 150
    learning_rate: float = 0.05
    max_depth: int = 5
    min_instances_per_node: int = 20
    max_bins: int = 255
    feature_subset: str = "all"
    subsampling_rate: float = 1.0
    seed: int = 42
    checkpoint_interval: int = 10
    cache_node_ids: bool = False
    exact_medians: bool = True
    fit_rows: int | None = None


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def preprocessing(fills: FillValues) -> list[Transformer | OneHotEncoder]:
    """The stages from raw columns to the feature vector."""
    exprs, slots = [], []
    for f, v in fills.numeric.items():
        slots.append(f"__slot_{len(slots)}")
        exprs.append(f"coalesce(nanvl(CAST({_ident(f)} AS DOUBLE), CAST(NULL AS DOUBLE)), "
                     f"CAST({_sql_string(repr(float(v)))} AS DOUBLE)) AS {slots[-1]}")
    vocab = [(f, values) for f, values in fills.vocab.items() if values]
    names = [f"__category_{i}" for i in range(len(vocab))]
    for name, (f, _) in zip(names, vocab, strict=True):
        exprs.append(f"coalesce(nullif(CAST({_ident(f)} AS STRING), ''), {_sql_string(fills.categorical[f])}) AS {name}")
    stages = [SQLTransformer(statement=f"SELECT {', '.join(['*', *exprs])} FROM __THIS__")]
    if vocab:
        places, encoded = [f"{x}_place" for x in names], [f"{x}_slots" for x in names]
        # an unseen value takes one more place, which the encoder drops
        stages += [StringIndexerModel.from_labels(values, name, place, "keep")
                   for (_, values), name, place in zip(vocab, names, places, strict=True)]
        stages.append(OneHotEncoder(inputCols=places, outputCols=encoded, dropLast=True))
        slots += encoded
    return [*stages, VectorAssembler(inputCols=slots, outputCol=_FEATURES, handleInvalid="error")]


@dataclass
class CohortModel:
    """A fitted propensity model and the names it needs."""

    pipeline: PipelineModel
    features: list[str]              # raw features the model reads, training order
    numeric: list[str]
    categorical: list[str]
    slots: list[str] = field(default_factory=list)  # encoded slot names, vector order
    fills: dict[str, str] = field(default_factory=dict)  # feature -> fitted fill value, as text
    sources: list[str] = field(default_factory=list)  # each slot's feature

    def slot_sources(self) -> list[tuple[str, str, str]]:
        """(slot name, source feature, 'numeric' or 'indicator') in vector order."""
        return [(slot, f, "numeric" if f in self.numeric else "indicator")
                for slot, f in zip(self.slots, self.sources, strict=True)]

    @property
    def classifier(self):
        return self.pipeline.stages[-1]

    def score(self, df: DataFrame, score_col: str = "propensity_score") -> DataFrame:
        """Add the probability of the positive class; every other column is kept."""
        check_scoring_columns(df, self.features)
        scored = self.pipeline.transform(df)
        prob = vector_to_array(F.col("probability"))[1]
        return scored.select(*[F.col(c) for c in df.columns], prob.alias(score_col))

    def save(self, path: str) -> None:
        """Write the pipeline and its feature roles into one folder, overwriting."""
        spark = active_session()
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        rows = ([(i, f, "numeric" if f in self.numeric else "categorical", self.fills.get(f))
                 for i, f in enumerate(self.features)]
                + [(len(self.features) + i, s, "slot", f) for i, (s, f) in enumerate(zip(self.slots, self.sources, strict=True))])
        (spark.createDataFrame(rows, "position int, name string, kind string, fill string")
         .coalesce(1).write.mode("overwrite").parquet(f"{path}/roles"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> CohortModel:
        pipeline = PipelineModel.read().session(spark).load(f"{path}/pipeline")
        rows = spark.read.parquet(f"{path}/roles").orderBy("position").collect()
        features = [r["name"] for r in rows if r["kind"] != "slot"]
        numeric = [r["name"] for r in rows if r["kind"] == "numeric"]
        categorical = [r["name"] for r in rows if r["kind"] == "categorical"]
        slots = [r["name"] for r in rows if r["kind"] == "slot"]
        sources = [r["fill"] for r in rows if r["kind"] == "slot"]
        fills = {r["name"]: r["fill"] for r in rows if r["kind"] != "slot" and r["fill"] is not None}
        return CohortModel(pipeline, features, numeric, categorical, slots, fills, sources)


def boosted_trees(settings: ModelSettings = ModelSettings()) -> GBTClassifier:
    """The boosted-tree classifier, not fitted yet."""
    whole = settings.feature_subset == "all" and settings.subsampling_rate == 1.0
    return (BoostedTrees if whole else GBTClassifier)(
        maxIter=settings.num_trees, stepSize=settings.learning_rate, maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_instances_per_node, maxBins=settings.max_bins,
        featureSubsetStrategy=settings.feature_subset, subsamplingRate=settings.subsampling_rate,
        seed=settings.seed, lossType="logistic", cacheNodeIds=settings.cache_node_ids,
        checkpointInterval=settings.checkpoint_interval)


def fit_partitions(rows: int, cores: int) -> int:
    """How many partitions to train on: as many as there are cores, fewer for few rows, and a
    multiple of the cores for very many."""
    return max(1, min(math.ceil(rows / FEWEST_ROWS), cores * math.ceil(rows / (cores * MOST_ROWS))))


def dealt_for_fit(train: DataFrame) -> DataFrame:
    """The same rows, evenly dealt over :func:`fit_partitions`.

    Every level of every tree is a pass over all partitions, and each of them sends its own
    statistics of all features.  So their number, more than that of the rows, sets the time of a
    fit.  Rows are dealt and ordered by their hash, so equal tables give equal models.
    """
    n = fit_partitions(train.count(), train.sparkSession.sparkContext.defaultParallelism)
    place = F.xxhash64(*[F.col(_ident(c)) for c in train.columns])
    return train.withColumn("__place", place).repartition(n, "__place").sortWithinPartitions("__place").drop("__place")


def fit_model(train: DataFrame, roles: FeatureRoles, cols: CohortColumns = DEFAULT_COLUMNS,
              settings: ModelSettings = ModelSettings(), classifier: Estimator | None = None,
              fills: FillValues | None = None) -> CohortModel:
    """Fit fill values, encoder and a classifier (boosted trees, unless another one that gives
    probabilities is named) on the training rows only.  ``fills`` are the fill values of these
    rows, if they are known already."""
    if settings.fit_rows is not None:
        share = settings.fit_rows / max(train.count(), 1)
        train = train.where(F.pmod(F.xxhash64(*train.columns), F.lit(1_000_000)) < share * 1_000_000)
    fills = fills or fit_fill_values(train, roles, settings.exact_medians)
    classifier = (classifier or boosted_trees(settings)).copy()
    classifier.setParams(featuresCol=_FEATURES, labelCol=cols.label, weightCol=_WEIGHT)
    pipeline = Pipeline(stages=[*preprocessing(fills), classifier])
    weighted = balanced_weights(train.withColumn(cols.label, F.col(cols.label).cast("double")),
                                cols.label, _WEIGHT)
    dealt = dealt_for_fit(weighted).persist()
    try:
        fitted = pipeline.fit(dealt)
    finally:
        dealt.unpersist()
    kept_numeric = fills.numeric_features
    features = [f for f in roles.features if f in kept_numeric or f in roles.categorical]
    fill_text = {**{f: repr(v) for f, v in fills.numeric.items()},
                 **{f: m for f, m in fills.categorical.items() if m is not None}}
    return CohortModel(fitted, features, kept_numeric, list(roles.categorical), fills.slot_names(), fill_text,
                       fills.slot_sources())


_SPLIT = re.compile(r"If \(feature (\d+) ")


def split_counts(model: CohortModel) -> dict[int, int]:
    """Internal split nodes per vector slot over all trees.

    Each internal node prints exactly one ``If (feature i ...)`` line in the
    trees' debug text, a public rendering of the fitted model.
    """
    return dict(Counter(int(m) for m in _SPLIT.findall(model.classifier.toDebugString)))


def feature_importance(model: CohortModel) -> DataFrame:
    """Split count and share per encoded slot (unused slots included), most used first.

    ``importance_pct = importance / max(total, 1) * 100`` rounded to 4 places.
    """
    spark = active_session()
    counts = split_counts(model)
    rows = [(name, int(counts.get(i, 0))) for i, name in enumerate(model.slots)]
    total = max(sum(c for _, c in rows), 1)
    df = spark.createDataFrame(rows, "feature string, importance long")
    return (df.withColumn("importance_pct", round4(F.col("importance") / F.lit(float(total)) * F.lit(100.0)))
            .orderBy(F.col("importance_pct").desc(), F.col("feature")))


def save_model(model: CohortModel, path: str) -> None:
    """Store fill values, vocabularies, feature order and trees in one folder."""
    model.save(path)


def load_model(spark: SparkSession, path: str) -> CohortModel:
    """Reload a model saved by :func:`save_model`; it scores exactly as before."""
    return CohortModel.load(spark, path)
