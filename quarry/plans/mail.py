"""Mail jobs: de-duplicated messages, text features and a logistic spam model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import features as ft
from quarry.operators import classify, growing_logistic, vectors
from quarry.session import stored

N_MESSAGE_FEATURES = len(ft.MESSAGE_WORDS) + len(ft.MESSAGE_CHARS) + 3


def read_mail(spark: SparkSession, root: str) -> DataFrame:
    """The raw deliveries table under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/mail_messages.parquet")


def messages(mail: DataFrame) -> DataFrame:
    """One row per msg_id: the first body in code-point order, the largest label, the first arrival.

    Repeated deliveries collapse map-side before the shuffle, however often
    one message is delivered.
    """
    return mail.groupBy("msg_id").agg(
        F.min("body").alias("body"),
        F.max("is_spam").alias("label"),
        F.min("received_at").alias("received_at"),
    )


def word_frequencies(msgs: DataFrame) -> DataFrame:
    """(msg_id, word, pct) for every message and listed word."""
    pairs = F.arrays_zip(
        F.array(*[F.lit(w) for w in ft.MESSAGE_WORDS]).alias("word"),
        ft.word_percentages(F.col("body")).alias("pct"),
    )
    return msgs.select("msg_id", F.inline(pairs))


def char_frequencies(msgs: DataFrame) -> DataFrame:
    """(msg_id, ch, pct) for every message and listed character."""
    pairs = F.arrays_zip(
        F.array(*[F.lit(c) for c in ft.MESSAGE_CHARS]).alias("ch"),
        ft.char_percentages(F.col("body")).alias("pct"),
    )
    return msgs.select("msg_id", F.inline(pairs))


def capital_runs(msgs: DataFrame) -> DataFrame:
    """(msg_id, run_mean, run_longest, run_total) per message."""
    return msgs.select("msg_id", ft.capital_runs(F.col("body")).alias("r")).select("msg_id", "r.*")


def message_features(msgs: DataFrame) -> DataFrame:
    """(msg_id, features, label): the message vector and its label (NULL if unlabelled)."""
    return msgs.select("msg_id", ft.message_vector(F.col("body")).alias("features"), "label")


@dataclass
class SpamModel:
    """Min-max scaling of the message vector and logistic weights on the scaled values."""

    lo: list[float]
    hi: list[float]
    w: list[float]
    b: float

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.lo, self.hi, self.w, self.b)], "lo array<double>, hi array<double>, w array<double>, b double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Keep the model as a one-row parquet table for later scoring."""
        self.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SpamModel:
        r = spark.read.parquet(path).first()
        return cls(list(r["lo"]), list(r["hi"]), list(r["w"]), float(r["b"]))

    def score(self, df: DataFrame, col: str = "features") -> DataFrame:
        """Add probability and prediction (probability > 0.5)."""
        scaled = vectors.scale_expr(
            F.col(col),
            F.array(*[F.lit(float(v)) for v in self.lo]),
            F.array(*[F.lit(float(v)) for v in self.hi]),
        )
        margin = vectors.dot(scaled, self.w) + F.lit(self.b)
        prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
        return df.withColumn("probability", prob).withColumn(
            "prediction", (F.col("probability") > 0.5).cast("int")
        )


def fit_spam_model(feats: DataFrame, C: float = 1.0) -> SpamModel:
    """Fit on labelled messages: scale by their range, then L2 logistic regression."""
    labelled = feats.where(F.col("label").isNotNull())
    ranges = vectors.feature_ranges(labelled, N_MESSAGE_FEATURES).first()
    lo, hi = [float(v) for v in ranges["lo"]], [float(v) for v in ranges["hi"]]
    scaled = labelled.withColumn(
        "scaled",
        vectors.scale_expr(
            F.col("features"), F.array(*[F.lit(v) for v in lo]), F.array(*[F.lit(v) for v in hi])
        ),
    )
    w, b = classify.logistic_fit(scaled, C=C)
    return SpamModel(lo, hi, w, b)


def score_unlabelled(feats: DataFrame, model: SpamModel) -> DataFrame:
    """(msg_id, probability, prediction) for every message without a label."""
    return model.score(feats.where(F.col("label").isNull())).select("msg_id", "probability", "prediction")


def filter_backtest(msgs: DataFrame) -> DataFrame:
    """Per UTC month of labelled messages: how a spam model trained on all earlier months judges that month.

    caught, false_alarms and log_loss are NULL when the earlier messages don't hold both labels.
    """
    spark = msgs.sparkSession
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    period = (F.year(day) * 12 + F.month(day) - 1).alias("period")
    rows = msgs.where("label is not null").select(period, ft.message_vector(F.col("body")).alias("features"), "label")
    rows = stored(rows, "labelled-messages")
    models = growing_logistic.fit_past_models(rows)
    past = spark.createDataFrame([(m.period, m.trained) for m in models], "period int, trained bigint")
    tested = rows.groupBy("period").agg(F.count("*").alias("tested"), F.sum("label").cast("bigint").alias("spam"))
    margin = F.when(F.col("label") == 1, -F.col("margin")).otherwise(F.col("margin"))
    judged = growing_logistic.score_periods(rows, models).groupBy("period").agg(
        F.count_if((F.col("margin") > 0) & (F.col("label") == 1)).alias("caught"),
        F.count_if((F.col("margin") > 0) & (F.col("label") == 0)).alias("false_alarms"),
        # ln(1 + exp(m)) without overflow
        F.avg(F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))).alias("log_loss"),
    )
    month = F.make_date(F.expr("period div 12").cast("int"), F.col("period") % 12 + 1, F.lit(1)).alias("month")
    found = tested.join(past, "period").join(judged, "period", "left")
    return found.select(month, "trained", "tested", "spam", "caught", "false_alarms", "log_loss")
