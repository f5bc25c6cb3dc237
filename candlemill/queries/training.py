"""Queries that prepare model inputs: scaling, sequences and the chronological train/test split."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import scaling, sequences
from candlemill.operators.indicators import usable_features
from candlemill.operators.updates import apply_updates
from candlemill.plans import training_set as preparation
from candlemill.schemas import FEATURES
from candlemill.sources.landing import uploads_from_log
from candlemill.sources.tables import read_bars, read_table
from candlemill.workspace import new_folder


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write scaled 15-row sequences with their labels, split 80/20 chronologically."""
    bars = read_bars(spark, data_dir)
    return preparation.build_training_set(bars, new_folder(spark, "training-set"))


def landing_to_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the training set from each symbol's latest landing snapshot."""
    uploads = uploads_from_log(read_table(spark, data_dir, "landing_files"))
    return preparation.landing_to_training_set(
        uploads, new_folder(spark, "training-set")
    )


def fit_minmax_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the min-max scaling bounds for each symbol and feature."""
    features = usable_features(read_bars(spark, data_dir))
    return preparation.store_bounds(features, new_folder(spark, "scaler"))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each symbol's usable features and target to [0, 1]."""
    scaled = scaling.scale_features(usable_features(read_bars(spark, data_dir)))
    return scaled.select("symbol", "date", *FEATURES, "target", "target_scaled")


def scale_with_train_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the features with bounds fitted on training rows only, to avoid data leakage."""
    scaled = sequences.scale_with_train_bounds(
        usable_features(read_bars(spark, data_dir))
    )
    return scaled.select("symbol", "date", "fitted", *FEATURES)


def sample_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows are dropped per symbol when converting bars to samples."""
    return sequences.sample_yield(read_bars(spark, data_dir))


def latest_input_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each symbol's latest input window from updated bars, scaled with the saved bounds."""
    bars = read_bars(spark, data_dir)
    scaler_folder = new_folder(spark, "scaler")
    preparation.store_bounds(usable_features(bars), scaler_folder)
    features = usable_features(
        apply_updates(bars, read_table(spark, data_dir, "bar_updates"))
    )
    windows = sequences.latest_input_windows(
        features, preparation.load_bounds(spark, scaler_folder)
    )
    return windows.select("symbol", "first_date", "last_date", "x")
