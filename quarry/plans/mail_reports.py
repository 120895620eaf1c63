"""Mail jobs as entry points taking a session and the folder of the mail table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import mail as M
from quarry.session import scratch_path


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return M.messages(M.read_mail(spark, root))


def message_word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Listed-word percentages of every message."""
    return M.word_frequencies(_messages(spark, root))


def message_char_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Listed-character percentages of every message."""
    return M.char_frequencies(_messages(spark, root))


def message_capital_runs(spark: SparkSession, root: str) -> DataFrame:
    """Capital-run statistics of every message."""
    return M.capital_runs(_messages(spark, root))


def message_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature vector and label of every message."""
    return M.message_features(_messages(spark, root))


def message_spam_classifier(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Fit the spam model on labelled messages, keep it, and score the unlabelled ones."""
    feats = M.message_features(_messages(spark, root))
    model = M.fit_spam_model(feats)
    model.save(spark, model_dir or scratch_path(spark, "spam-model"))
    return M.score_unlabelled(feats, model)


def spam_filter_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Month by month, how a spam filter trained on earlier mail would have judged the new mail."""
    return M.filter_backtest(_messages(spark, root))
