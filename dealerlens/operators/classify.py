"""Journey-stage classifiers.

Two interchangeable scorers add ``<j>_prob`` columns to a frame of reviews:

* :class:`BiLstmScorer` runs a supplied bidirectional LSTM (token embedding ->
  one BiLSTM layer -> max over time -> linear -> sigmoid) over fixed-length
  token-id sequences.  The forward pass is NumPy inside ``mapInPandas`` on
  Arrow batches; the weights are broadcast once per executor.  Scores do not
  depend on how rows are batched.
* :class:`TfidfLogisticScorer` is a Spark ML model trained here from
  hand-labelled reviews: hashed term frequencies, IDF, and one logistic
  regression per stage.

Token ids come from :func:`encode_reviews`, a broadcast join against the
vocabulary (bounded by the model) followed by an ordered re-assembly per
review.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlens import config
from dealerlens.functions.text import classifier_tokens
from dealerlens.session import cut_lineage

PAD, UNK = "<PAD>", "<UNK>"
MAX_VOCAB = 5_000_000
# The gates of a recurrent unit, in the order of the stacked weights.
GATES = ("input", "forget", "cell", "output")


def tokenize_reviews(reviews: DataFrame, text_col: str = "review") -> DataFrame:
    """``review_id`` and its classifier tokens (lower-cased, punctuation deleted)."""
    return reviews.select("review_id", classifier_tokens(F.col(text_col)).alias("tokens"))


def special_ids(vocab: DataFrame) -> tuple[int, int]:
    """(pad id, unknown id) of a vocabulary, defaulting to 0 and 1."""
    rows = {r["token"]: r["token_id"] for r in vocab.where(F.col("token").isin(PAD, UNK)).collect()}
    return int(rows.get(PAD, 0)), int(rows.get(UNK, 1))


def encode_reviews(tokens: DataFrame, vocab: DataFrame, max_len: int = 64) -> DataFrame:
    """Exactly ``max_len`` token ids per review: first ``max_len`` tokens, unknown
    tokens mapped to ``<UNK>``, right-padded with ``<PAD>``."""
    pad_id, unk_id = special_ids(vocab)
    n_vocab = vocab.limit(MAX_VOCAB + 1).count()
    lookup = vocab.select(F.col("token").alias("_tok"), F.col("token_id").cast("int").alias("_id"))
    lookup = F.broadcast(lookup) if n_vocab <= MAX_VOCAB else lookup
    exploded = tokens.select("review_id", F.posexplode_outer(F.slice("tokens", 1, max_len)).alias("pos", "_tok"))
    ids = (
        exploded.join(lookup, "_tok", "left")
        .groupBy("review_id")
        .agg(F.array_sort(F.collect_list(
            F.when(F.col("pos").isNotNull(),
                   F.struct("pos", F.coalesce(F.col("_id"), F.lit(unk_id)).alias("id"))))).alias("_ids"))
    )
    seq = F.transform("_ids", lambda x: x["id"])
    return ids.select(
        "review_id",
        F.concat(seq, F.array_repeat(F.lit(pad_id), F.lit(max_len) - F.size(seq))).alias("token_ids"),
    )


# ---------------------------------------------------------------------------
# Bidirectional LSTM scorer
# ---------------------------------------------------------------------------

@dataclass
class BiLstmWeights:
    """Weights of the stage network; gate order i, f, g, o (as PyTorch stores them).

    embedding: [vocab, E]; w_ih_*: [4H, E]; w_hh_*: [4H, H]; b_ih_*, b_hh_*: [4H]
    for the forward (``f``) and backward (``b``) directions; out_w: [4, 2H];
    out_b: [4].
    """

    embedding: np.ndarray
    w_ih_f: np.ndarray
    w_hh_f: np.ndarray
    b_ih_f: np.ndarray
    b_hh_f: np.ndarray
    w_ih_b: np.ndarray
    w_hh_b: np.ndarray
    b_ih_b: np.ndarray
    b_hh_b: np.ndarray
    out_w: np.ndarray
    out_b: np.ndarray

    @classmethod
    def load(cls, path: str) -> "BiLstmWeights":
        """Load weights saved with ``numpy.savez`` under the field names."""
        with np.load(path) as data:
            return cls(**{k: data[k] for k in cls.__dataclass_fields__})

    @classmethod
    def from_tables(cls, vectors: DataFrame, network: DataFrame) -> "BiLstmWeights":
        """Weights from a table of token vectors and one of units.

        ``vectors`` has ``token_id`` and ``weights``.  ``network`` has a row per
        ``layer`` (forward, backward, stage), ``gate`` and ``unit``, whose
        ``weights`` are those of the inputs, of the layer's previous outputs and
        the bias.  Both are bounded by the model, not by the reviews.
        """
        tokens = vectors.select("token_id", "weights").toArrow()
        ids = tokens.column(0).to_numpy()
        rows = np.array(tokens.column(1).to_pylist(), dtype=float)
        embedding = np.zeros((ids.max() + 1, rows.shape[1]))
        embedding[ids] = rows
        units: dict[tuple[str, str | None], list] = {}
        for row in network.orderBy("unit").collect():
            units.setdefault((row["layer"], None if row["layer"] == "stage" else row["gate"]), []).append(row["weights"])
        size = embedding.shape[1]
        parts = {}
        for layer, d in (("forward", "f"), ("backward", "b")):
            w = np.concatenate([np.array(units[layer, gate], dtype=float) for gate in GATES])
            parts |= {f"w_ih_{d}": w[:, :size], f"w_hh_{d}": w[:, size:-1], f"b_ih_{d}": w[:, -1], f"b_hh_{d}": np.zeros(len(w))}
        stage = np.array(units["stage", None], dtype=float)
        return cls(embedding=embedding, **parts, out_w=stage[:, :-1], out_b=stage[:, -1])

    def save(self, path: str) -> None:
        np.savez(path, **self.__dict__)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-x))


def _layer(x: np.ndarray, w_ih, w_hh, b_ih, b_hh) -> tuple[np.ndarray, np.ndarray]:
    """Gate inputs of each row of ``x``, and the weights of previous outputs.

    A sigmoid is a shifted tanh of half its argument, so the sigmoid gates are
    halved here and one tanh serves all four.
    """
    scale = np.repeat([0.5, 0.5, 1.0, 0.5], w_hh.shape[1])
    return (x @ w_ih.T + b_ih + b_hh) * scale, np.ascontiguousarray((w_hh * scale[:, None]).T)


def _step(inputs: np.ndarray, h: np.ndarray, c: np.ndarray, w_hh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Output and cell state of a layer after one more position."""
    i, f, g, o = np.split(np.tanh(inputs + h @ w_hh), 4, axis=1)
    c = 0.5 * ((f + 1) * c + (i + 1) * g)
    return 0.5 * (o + 1) * np.tanh(c), c


def bilstm_forward(w: BiLstmWeights, ids: np.ndarray, pad_id: int = 0, batch: int = 256) -> np.ndarray:
    """Stage probabilities [B, 4] for token ids [B, T] (padding is not masked).

    Gate inputs are computed once per distinct id.  The backward layer starts with
    the padding, whose states are the same for all rows, so they are computed once
    and each row joins in at its last token.
    """
    known, x = np.unique(np.append(ids, pad_id), return_inverse=True)
    pad, x = x[-1], x[:-1].reshape(ids.shape)
    forward, w_f = _layer(w.embedding[known], w.w_ih_f, w.w_hh_f, w.b_ih_f, w.b_hh_f)
    backward, w_b = _layer(w.embedding[known], w.w_ih_b, w.w_hh_b, w.b_ih_b, w.b_hh_b)
    width, units = ids.shape[1], len(w_f)

    h = c = np.zeros((1, units))
    padding = [(h, c, np.full((1, units), -np.inf))]
    for _ in range(width):
        h, c = _step(backward[[pad]], h, c, w_b)
        padding.append((h, c, np.maximum(padding[-1][2], h)))
    pad_h, pad_c, pad_top = (np.concatenate(part) for part in zip(*padding, strict=True))

    lengths = ((x != pad) * np.arange(1, width + 1)).max(axis=1, initial=0)
    longest_first = np.argsort(-lengths, kind="stable")
    out = np.empty((len(ids), len(w.out_b)))
    for start in range(0, len(ids), batch):
        rows = longest_first[start:start + batch]
        tokens, length = x[rows], lengths[rows]
        h = c = np.zeros((len(rows), units))
        top_f = np.full((len(rows), units), -np.inf)
        for t in range(width):
            h, c = _step(forward[tokens[:, t]], h, c, w_f)
            np.maximum(top_f, h, out=top_f)
        h, c, top_b = (part[width - length] for part in (pad_h, pad_c, pad_top))
        for t in range(length[0] - 1, -1, -1):
            n = np.count_nonzero(length > t)
            h[:n], c[:n] = _step(backward[tokens[:n, t]], h[:n], c[:n], w_b)
            np.maximum(top_b[:n], h[:n], out=top_b[:n])
        out[rows] = _sigmoid(np.concatenate([top_f, top_b], axis=1) @ w.out_w.T + w.out_b)
    return out


class BiLstmScorer:
    """Adds ``<j>_prob`` columns by running the stage network over encoded text."""

    def __init__(self, weights: BiLstmWeights, vocab: DataFrame, max_len: int = 64,
                 batch_size: int = 256):
        self.weights = weights
        self.vocab = vocab
        self.max_len = max_len
        self.batch_size = batch_size

    def probabilities(self, encoded: DataFrame) -> DataFrame:
        """(review_id, <j>_prob...) for rows with ``token_ids``.

        Every distinct sequence is scored once, so equal texts score equally.
        """
        encoded = cut_lineage(encoded.select("review_id", "token_ids"), "encoded")
        context = encoded.sparkSession.sparkContext
        shared = context.broadcast(self.weights)
        batch, (pad_id, _) = self.batch_size, special_ids(self.vocab)
        names = [config.prob_col(s) for s in config.STAGES]
        schema = T.StructType([T.StructField("token_ids", encoded.schema["token_ids"].dataType)]
                              + [T.StructField(name, T.DoubleType()) for name in names])

        def score(batches):
            for pdf in batches:
                if len(pdf):
                    scores = bilstm_forward(shared.value, np.stack(pdf["token_ids"].to_numpy()), pad_id, batch)
                    yield pdf.assign(**dict(zip(names, scores.T, strict=True)))

        # Sequences are small but slow to score, so few megabytes must still reach every core.
        tasks = max(context.defaultParallelism, int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        scored = encoded.select("token_ids").distinct().repartition(tasks).mapInPandas(score, schema)
        return encoded.join(scored, "token_ids").select("review_id", *names)

    def score(self, reviews: DataFrame) -> DataFrame:
        encoded = encode_reviews(tokenize_reviews(reviews), self.vocab, self.max_len)
        return reviews.join(self.probabilities(encoded), "review_id", "left")


# ---------------------------------------------------------------------------
# Trainable TF-IDF + logistic regression scorer
# ---------------------------------------------------------------------------

def _features_pipeline(num_features: int) -> list:
    return [
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=1),
    ]


class TfidfLogisticScorer:
    """A trained multi-label stage classifier (one logistic regression per stage)."""

    def __init__(self, features: PipelineModel, stage_models: dict[str, PipelineModel]):
        self.features = features
        self.stage_models = stage_models

    @staticmethod
    def _tokens(df: DataFrame, text_col: str) -> DataFrame:
        return df.withColumn("tokens", classifier_tokens(F.col(text_col)))

    @classmethod
    def fit(cls, labelled: DataFrame, text_col: str = "review", num_features: int = 1 << 18,
            reg_param: float = 0.01) -> "TfidfLogisticScorer":
        """Fit on rows with ``text_col`` and one 0/1 column per stage.

        A null label leaves the row out for that stage only.
        """
        data = cls._tokens(labelled, text_col)
        features = Pipeline(stages=_features_pipeline(num_features)).fit(data)
        featured = features.transform(data).select("features", *config.STAGES).persist()
        try:
            models = {}
            for s in config.STAGES:
                lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                                        probabilityCol=f"_p_{s}", rawPredictionCol=f"_r_{s}",
                                        predictionCol=f"_y_{s}")
                rows = featured.where(F.col(s).isNotNull()).select(
                    "features", F.col(s).cast("double").alias("label"))
                models[s] = Pipeline(stages=[lr]).fit(rows)
        finally:
            featured.unpersist()
        return cls(features, models)

    def score(self, reviews: DataFrame, text_col: str = "review") -> DataFrame:
        scored = self.features.transform(self._tokens(reviews, text_col))
        for s in config.STAGES:
            scored = self.stage_models[s].transform(scored).withColumn(
                config.prob_col(s), vector_to_array(F.col(f"_p_{s}"))[1])
        return scored.select(*reviews.columns, *[config.prob_col(s) for s in config.STAGES])

    def save(self, path: str) -> None:
        self.features.write().overwrite().save(f"{path}/features")
        for s, m in self.stage_models.items():
            m.write().overwrite().save(f"{path}/{s}")

    @classmethod
    def load(cls, path: str) -> "TfidfLogisticScorer":
        return cls(PipelineModel.load(f"{path}/features"),
                   {s: PipelineModel.load(f"{path}/{s}") for s in config.STAGES})


def held_out(label_id: F.Column, folds: int = 5) -> F.Column:
    """Rows whose id is divisible by ``folds`` are held out for evaluation."""
    return (label_id % folds) == 0


def predict_stages(scorer, rows: DataFrame, key: str = "label_id",
                   threshold: float = config.JOURNEY_THRESHOLD) -> DataFrame:
    """(key, <j>_prob, <j>_pred) for each row."""
    scored = scorer.score(rows.select(key, F.coalesce(F.col("review"), F.lit("")).alias("review")))
    cols = []
    for s in config.STAGES:
        p = F.col(config.prob_col(s))
        cols += [p.alias(config.prob_col(s)), (p > threshold).cast("int").alias(config.pred_col(s))]
    return scored.select(key, *cols)


def evaluate_stages(predictions: DataFrame, labels: DataFrame, key: str = "label_id") -> DataFrame:
    """Per-stage and micro-averaged support, precision, recall and F1.

    Only rows with a non-null label for a stage count for that stage.
    """
    joined = predictions.join(labels.select(key, *config.STAGES), key)
    per_stage = joined.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).alias("y"), F.col(config.pred_col(s)).alias("p"))
        for s in config.STAGES
    ])).alias("x")).select("x.*").where(F.col("y").isNotNull())
    counts = per_stage.groupBy("stage").agg(
        F.count_if(F.col("y") == 1).alias("support"),
        F.count_if((F.col("y") == 1) & (F.col("p") == 1)).alias("tp"),
        F.count_if((F.col("y") != 1) & (F.col("p") == 1)).alias("fp"),
        F.count_if((F.col("y") == 1) & (F.col("p") != 1)).alias("fn"),
    )
    micro = counts.agg(*[F.sum(c).alias(c) for c in ("support", "tp", "fp", "fn")]) \
        .withColumn("stage", F.lit("micro"))
    grid = labels.sparkSession.createDataFrame(
        [(s, i) for i, s in enumerate([*config.STAGES, "micro"])], "stage string, _o int")
    allc = grid.join(counts.unionByName(micro), "stage", "left")
    tp, fp, fn = (F.coalesce(F.col(c), F.lit(0)) for c in ("tp", "fp", "fn"))
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    f1 = F.when((precision + recall) > 0, 2 * precision * recall / (precision + recall))
    return allc.select(
        "stage", F.coalesce(F.col("support"), F.lit(0)).cast("bigint").alias("support"),
        precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
    )

