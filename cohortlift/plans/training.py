"""Train, evaluate, score and report: the propensity jobs end to end.

``train_and_report`` takes a labelled cohort and a cohort to score and writes
the model, every ranked user, the top slice and six report tables.
``score_cohort`` reloads a saved model and ranks a new cohort.  Both rank with
the distributed ranking of :mod:`cohortlift.operators.ranking`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.columns import DEFAULT_COLUMNS, CohortColumns, FeatureRoles, check_scoring_columns, resolve_roles, select_output
from cohortlift.ml.model import (
    MODEL_NAME,
    CohortModel,
    ModelSettings,
    feature_importance,
    fit_model,
    load_model,
    save_model,
)
from cohortlift.operators.buckets import feature_bucket_analysis, score_bucket_outcomes, score_bucket_summary
from cohortlift.operators.deciles import percentile_distribution
from cohortlift.operators.metrics import classify_at_threshold, confusion_counts, roc_auc, threshold_metrics
from cohortlift.operators.ranking import add_rank_and_decile, top_slice_size
from cohortlift.operators.quality import require_valid, validate_cohort
from cohortlift.operators.sampling import stratified_split
from cohortlift.sources.sinks import write_ordered_csv, write_report, write_scores
from cohortlift.functions.scalar import round4
from cohortlift.sources.tables import clean_cohort, read_cohort, read_table

SCORE = "propensity_score"
REPORT_NAMES = ("Model_Metrics", "Feature_Importance", "Percentile_Distribution", "Test_Score_Buckets",
                "Predict_Score_Buckets", "Feature_Level_Buckets")


def distinct_clean(df: DataFrame) -> DataFrame:
    """Exact repeats once, then empty strings and NaN as NULL (as the model's own
    preprocessing treats them when scoring)."""
    return clean_cohort(df.distinct(), ("",))


@dataclass
class TrainingRun:
    """A labelled cohort split into train/test rows and the model fitted on the train rows."""

    roles: FeatureRoles
    split: DataFrame
    model: CohortModel
    cols: CohortColumns = DEFAULT_COLUMNS
    settings: ModelSettings = field(default_factory=ModelSettings)

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train").drop("split")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test").drop("split")


def prepare_training(labelled: DataFrame, cols: CohortColumns = DEFAULT_COLUMNS,
                     settings: ModelSettings = ModelSettings(), test_size: float = 0.2,
                     seed: int = 42, validate: bool = True) -> TrainingRun:
    """Validate the export (training stops on any rejected row), take distinct
    rows, split them with exact class counts and fit the model on the train
    split only (fill values included)."""
    distinct = labelled.distinct().persist()  # repeats are looked for once
    try:
        if validate:
            require_valid(validate_cohort(distinct, cols))
        rows = clean_cohort(distinct, ("",))
        roles = resolve_roles(rows.schema, cols)
        split = stratified_split(rows, cols.label, cols.keys, test_size, seed).persist()
        model = fit_model(split.where(F.col("split") == "train").drop("split"), roles, cols, settings)
    finally:
        distinct.unpersist()
    return TrainingRun(roles, split, model, cols, settings)


_RUNS: dict[tuple, TrainingRun] = {}


def training_run_for(spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings(),
                     table: str = "cohort_train") -> TrainingRun:
    """The training run on ``data_dir``'s labelled cohort, fitted once per session.

    Several reports (scores, importance, metrics) come from one fitted model;
    they share it instead of refitting, until the table's files change.
    """
    rows = read_table(spark, data_dir, table)
    files = rows.select("_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size").distinct()
    version = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), table, settings, tuple(version))
    if key not in _RUNS:
        _RUNS[key] = prepare_training(rows, settings=settings)
    return _RUNS[key]


def rank_scored(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Key columns, score and within-table decile, rows in rank order."""
    ranked = add_rank_and_decile(scored.select(*keys, SCORE), SCORE, keys)
    return ranked.select(*keys, SCORE, "score_decile", "score_rank")


def model_metrics(run: TrainingRun, prediction_rows: int | DataFrame, threshold: float = 0.5,
                  test_scored: DataFrame | None = None) -> DataFrame:
    """One row: model name, row counts, exact AUC, threshold metrics and
    confusion counts of the held-out split (scored here unless given)."""
    label = run.cols.label
    scored = test_scored if test_scored is not None else run.model.score(run.test)
    test_scored = classify_at_threshold(scored, SCORE, threshold)
    counts = confusion_counts(test_scored, label).persist()
    sizes = run.split.agg(F.count_if(F.col("split") == "train").cast("long").alias("train_rows"),
                          F.count_if(F.col("split") == "test").cast("long").alias("test_rows"))
    if isinstance(prediction_rows, DataFrame):
        predicted = prediction_rows.agg(F.count(F.lit(1)).cast("long")).scalar()
    else:
        predicted = F.lit(int(prediction_rows)).cast("long")
    auc = roc_auc(test_scored, SCORE, label).select(round4(F.col("auc_roc"))).scalar()
    rates = threshold_metrics(counts)
    return counts.select(
        F.lit(MODEL_NAME).alias("model"),
        sizes.select("train_rows").scalar().alias("train_rows"),
        sizes.select("test_rows").scalar().alias("test_rows"),
        predicted.alias("prediction_rows"), auc.alias("auc_roc"),
        *[rates.select(c).scalar().alias(c) for c in rates.columns],
        "true_positives", "false_positives", "true_negatives", "false_negatives")


def report_builders(run: TrainingRun, predicted: DataFrame,
                    threshold: float = 0.5) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the six report tables of a training run and its scored
    prediction cohort; the train and test splits are scored once and shared."""
    label, keys = run.cols.label, run.cols.keys
    train_scored = run.model.score(run.train).persist()
    test_scored = run.model.score(run.test).persist()
    return {
        "Model_Metrics": lambda: model_metrics(run, predicted, threshold, test_scored),
        "Feature_Importance": lambda: feature_importance(run.model),
        "Percentile_Distribution": lambda: percentile_distribution(
            {"train": train_scored, "test": test_scored, "predict": predicted}, ["train", "test"],
            label, SCORE, keys),
        "Test_Score_Buckets": lambda: score_bucket_outcomes(test_scored, label, SCORE),
        "Predict_Score_Buckets": lambda: score_bucket_summary(predicted, SCORE),
        "Feature_Level_Buckets": lambda: feature_bucket_analysis(
            test_scored, run.roles.numeric, run.roles.categorical, run.roles.features, SCORE),
    }


def report_tables(run: TrainingRun, predicted: DataFrame, threshold: float = 0.5) -> dict[str, DataFrame]:
    """The six report tables of a training run and its scored prediction cohort."""
    return {name: build() for name, build in report_builders(run, predicted, threshold).items()}


def train_and_report(labelled: DataFrame, to_score: DataFrame, out_dir: str,
                     settings: ModelSettings = ModelSettings(), top_pct: float = 10,
                     threshold: float = 0.5, test_size: float = 0.2, seed: int = 42,
                     cols: CohortColumns = DEFAULT_COLUMNS, run: TrainingRun | None = None) -> DataFrame:
    """Split, fit, evaluate, score and write every output under ``out_dir``:

    ``model/`` (reloadable pipeline), ``all_predicted_users/`` and
    ``top_{pct}pct_users/`` (CSV with header, best first) and ``reports/<name>/``.
    Every output is overwritten, so a rerun after a stop leaves one consistent
    set.  Returns the ranked prediction cohort.
    """
    run = run or prepare_training(labelled, cols, settings, test_size, seed)
    keys = cols.keys
    predicted = run.model.score(distinct_clean(to_score)).select(*keys, SCORE).persist()
    ranked = rank_scored(predicted, keys).persist()
    save_model(run.model, f"{out_dir}/model")
    write_scores(ranked, out_dir)
    write_scores(ranked, out_dir, top_pct)
    write_report(report_builders(run, predicted, threshold), f"{out_dir}/reports")
    return ranked.select(*keys, SCORE, "score_decile")


def train_on_files(spark: SparkSession, labelled_path: str, to_score_path: str, out_dir: str, cols: CohortColumns,
                   fmt: str = "csv", settings: ModelSettings = ModelSettings(), top_pct: float = 10,
                   test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """:func:`train_and_report` on cohort files with column names of their own.

    Only the id, date and label columns are named, in ``cols``; every other column of the labelled
    file is a feature.  The file to score may have its columns in any order, and more of them; if it
    lacks a feature, the job stops before it trains.
    """
    labelled, to_score = read_cohort(spark, labelled_path, fmt), read_cohort(spark, to_score_path, fmt)
    check_scoring_columns(to_score, [*cols.keys, *resolve_roles(labelled.schema, cols).features])
    return train_and_report(labelled, to_score, out_dir, settings, top_pct, test_size=test_size, seed=seed, cols=cols)


def top_slice(ranked: DataFrame, pct: float) -> DataFrame:
    """Rows ranked within the best ``max(1, floor(n * pct / 100))``."""
    n = ranked.agg(F.count(F.lit(1)).alias("n")).scalar()
    return ranked.where(F.col("score_rank") <= top_slice_size(n, pct))


def score_cohort(spark: SparkSession, model_path: str, cohort: DataFrame, out_path: str | None = None,
                 cols: CohortColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Reload a saved model and rank ``cohort`` best first with deciles relative
    to this cohort.  Missing features are an error; extra columns are ignored.
    Without key columns only the score and decile are returned."""
    model = load_model(spark, model_path)
    rows = distinct_clean(cohort)
    scored = select_output(model.score(rows), cols, SCORE)
    keys = [k for k in cols.keys if k in scored.columns]
    if keys:
        ranked = rank_scored(scored, keys)
    else:
        ranked = add_rank_and_decile(scored.select(SCORE), SCORE, [], count_col="__n")
    out = ranked.select(*keys, SCORE, "score_decile", "score_rank")
    if out_path:
        write_ordered_csv(out, out_path, ["score_rank"], drop=["score_rank"])
    return out.select(*keys, SCORE, "score_decile")
