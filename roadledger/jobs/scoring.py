"""Model training, persistence and batch scoring."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from roadledger.models.duration import evaluate_duration, predict_duration
from roadledger.models.features import FIRST_HELD_OUT_YEAR, RidgeModel
from roadledger.models.regimes import Regimes, filter_complete_readings, train_regimes
from roadledger.models.severity import evaluate_severity, score_severity
from roadledger.operators.cleaning import clean_reports
from roadledger.sources.files import Files

MODELS = ("severity", "duration", "regimes")


def train_model(
    name: str,
    raw_df: DataFrame,
    model_dir: str,
    held_out_from: int = FIRST_HELD_OUT_YEAR,
) -> None:
    """Train one of ``MODELS`` on raw reports and save it to ``model_dir``, which must be a new folder.

    The severity and duration models train on the years before ``held_out_from`` and log evaluation metrics
    on the held-out years.
    """
    reports_df = clean_reports(raw_df)
    match name:
        case "severity":
            evaluate_severity(reports_df, model_dir, held_out_from)
        case "duration":
            evaluate_duration(reports_df, model_dir, held_out_from)
        case "regimes":
            train_regimes(filter_complete_readings(reports_df)).save(
                raw_df.sparkSession, model_dir
            )
        case _:
            raise ValueError(f"unknown model: {name}")
    if not Files(raw_df.sparkSession).exists(model_dir):
        raise ValueError(f"no reports before {held_out_from} to learn the {name} from")


def apply_model(name: str, raw_df: DataFrame, model_dir: str) -> DataFrame:
    """Clean and score reports with a saved model, adding ``probability``, ``predicted_minutes`` or ``regime``."""
    reports_df = clean_reports(raw_df)
    match name:
        case "severity":
            return score_severity(LogisticRegressionModel.load(model_dir), reports_df)
        case "duration":
            return predict_duration(RidgeModel.load(model_dir), reports_df)
        case "regimes":
            return Regimes.load(raw_df.sparkSession, model_dir).assign(
                filter_complete_readings(reports_df)
            )
        case _:
            raise ValueError(f"unknown model: {name}")
