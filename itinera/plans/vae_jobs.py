"""Ready-to-run VAE jobs over a folder of input tables.

The inputs are derived by Spark from the raw tables: the vocabulary gives
N = V+1, the aligned content matrix gives E, and the narratives give each
session's multi-hot set. Scoring jobs use the deterministic initial weights of
:func:`itinera.models.vae.layers.init_weights`; training jobs start from them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.config import SESSION_KEY, JobParams
from itinera.models.vae.blocks import encoder_input, fixed_layers, score_sessions
from itinera.models.vae.carry_over import carry_over_weights
from itinera.models.vae.layers import (
    check_content_matrix,
    init_weights,
    layer_shapes,
    weights_from_table,
    weights_to_table,
)
from itinera.models.vae.scoring import (
    CONTENT_MODES,
    embed_descriptions,
    item_projection,
    precision_recall,
    sample_latent,
    with_modes,
)
from itinera.models.vae.training import TrainParams, TrainResult, best_epochs, best_epochs_table, loss_history, train
from itinera.operators.content import content_matrix, vocabulary_tours
from itinera.operators.encoding import encode_narratives, multi_hot
from itinera.operators.joins import join_dimension
from itinera.plans.dataset import DatasetBuild, clean_tour_content, prepare_dataset
from itinera.schemas import WEIGHTS_SCHEMA
from itinera.session import cut_lineage, job_dir, source_signature, temporary_tables
from itinera.sources.content import read_content_embeddings
from itinera.sources.layout import TableLayout
from itinera.sources.versions import current_version, new_version, save_version

DEFAULT = JobParams()
KEYS = list(SESSION_KEY)


@dataclass
class VaeInputs:
    build: DatasetBuild
    vocabulary: DataFrame
    n: int
    matrix: DataFrame
    weights_table: DataFrame
    params: JobParams
    _weights: object = field(default=None, repr=False)

    @property
    def weights(self):
        if self._weights is None:
            self._weights = weights_from_table(self.weights_table, self.params.vae.max_broadcast_bytes,
                                               layer_shapes(self.n, self.params.vae))
        return self._weights

    def sessions(self, narratives: DataFrame | None = None, keys: list[str] = KEYS) -> DataFrame:
        narratives = self.build.narratives if narratives is None else narratives
        encoded = encode_narratives(narratives, self.vocabulary, "error", keys, n_vocabulary=self.n - 1)
        return multi_hot(encoded, self.n - 1, keys)

    def projection(self, weights: DataFrame | None = None) -> DataFrame:
        """Each slot's content vector through the two content layers of a weights table."""
        content = fixed_layers(self.weights_table if weights is None else weights, (1, 2), self.params.vae)
        return item_projection(self.build.spark, self.matrix, content)

    def scored(self, sessions: DataFrame, outputs: list[str], weights: DataFrame | None = None, keys: list[str] = KEYS,
               **options) -> DataFrame:
        """Sessions scored with a weights table, the initial one by default."""
        return score_sessions(sessions, self.weights_table if weights is None else weights,
                              cut_lineage(self.projection(weights).select("item_index", "score")), self.n, outputs,
                              self.params.vae, keys, **options)


def vae_inputs(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> VaeInputs:
    """Vocabulary, N, the checked content matrix and the initial weights table."""
    build = DatasetBuild(spark, TableLayout(data_dir), params.dataset)
    return _inputs(build, build.vocabulary, clean_tour_content(spark, data_dir, params), params)


def _inputs(build: DatasetBuild, vocabulary: DataFrame, content: DataFrame, params: JobParams) -> VaeInputs:
    n = vocabulary.count() + 1
    matrix = cut_lineage(content_matrix(vocabulary, content, params.content.dimension))
    check_content_matrix(matrix, n, params.vae.content_dim)
    return VaeInputs(build, vocabulary, n, matrix, init_weights(build.spark, n, params.vae), params)


def vae_init_weights(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """The seven layers' initial weights, after checking the content matrix is N x 768."""
    return vae_inputs(spark, data_dir, params).weights_table


def vae_item_projection(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Each index's content vector through the two content layers: 300 values and a score."""
    inputs = vae_inputs(spark, data_dir, params)
    return inputs.projection()


def _scored(spark: SparkSession, data_dir: str, params: JobParams, outputs, modes=CONTENT_MODES) -> DataFrame:
    inputs = vae_inputs(spark, data_dir, params)
    return inputs.scored(with_modes(inputs.sessions(), modes), outputs)


def vae_encoder_input(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Each session's sparse encoder input under both content modes."""
    inputs = vae_inputs(spark, data_dir, params)
    out = encoder_input(with_modes(inputs.sessions(), CONTENT_MODES), inputs.projection(), inputs.n, KEYS)
    return out.select(*KEYS, "content_mode", "item_indices", "visited_values", "other_value")


def vae_encode(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Latent mean and log-variance of each session under both content modes."""
    return _scored(spark, data_dir, params, ["latent"]).select(*KEYS, "content_mode", "mu", "logvar")


def vae_sample(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """A seeded latent sample of each session (content mode per_item)."""
    encoded = _scored(spark, data_dir, params, ["latent"], ["per_item"])
    return sample_latent(encoded, params.vae.seed, KEYS).select(*KEYS, "mu", "logvar", "z")


def vae_reconstruct(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Predicted slots (p >= 0.5 from the latent mean) and actual slots of each session."""
    out = _scored(spark, data_dir, params, ["reconstruct"])
    return out.select(*KEYS, "content_mode", "predicted_indices", "actual_indices")


def vae_loss(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Reconstruction and divergence loss of each session."""
    return _scored(spark, data_dir, params, ["loss"]).select(*KEYS, "content_mode", "bce", "kld", "loss")


def vae_precision_recall(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Pooled precision and recall of the reconstruction per content mode."""
    return precision_recall(vae_reconstruct(spark, data_dir, params))


def vae_top_k_recommendations(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """The 10 tours of highest reconstruction probability for each session."""
    inputs = vae_inputs(spark, data_dir, params)
    sessions = with_modes(inputs.sessions(), ["per_item"])
    scored = inputs.scored(sessions, ["top_k"], top_k=params.similarity.k)
    return _ranked_tours(scored, inputs)


def _ranked_tours(scored: DataFrame, inputs: VaeInputs) -> DataFrame:
    """One row per session and rank, with the tour's token and probability."""
    ranked = scored.select(*KEYS, F.posexplode(F.arrays_zip("top_indices", "top_p")).alias("pos", "t")).select(
        *KEYS, (F.col("pos") + 1).cast("int").alias("rank"), F.col("t.top_indices").alias("tour_index"),
        F.col("t.top_p").alias("p"),
    )
    named = join_dimension(ranked, inputs.vocabulary, "tour_index", "inner", n_rows=inputs.n - 1)
    return named.select(*KEYS, "rank", "tour_token", "p")


@temporary_tables()
def vae_weights_roundtrip(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """The weights table written to storage and read back with its declared schema."""
    return save_version(vae_inputs(spark, data_dir, params).weights_table, job_dir(spark, data_dir, params, "vae", "weights"),
                        WEIGHTS_SCHEMA)


def _split_sessions(inputs: VaeInputs, side: str) -> DataFrame:
    narratives = inputs.build.train_test_narratives.filter(F.col("side") == side).drop("side")
    return inputs.sessions(narratives)


def _trained_dir(spark: SparkSession, data_dir: str, params: JobParams, train_params: object, name: str) -> str:
    """Where results of training on these very files with these parameters are kept."""
    layout = TableLayout(data_dir)
    signature = source_signature(spark, [*layout.tour_views, layout.content_embeddings])
    return job_dir(spark, signature, (params, train_params), "vae", name)


def _train(inputs: VaeInputs, data_dir: str, train_params: TrainParams) -> DataFrame:
    spark, params = inputs.build.spark, inputs.params
    result = train(spark, _split_sessions(inputs, "train"), inputs.matrix, inputs.weights, params.vae,
                   train_params, keys=KEYS)
    save_version(loss_history(spark, result), _trained_dir(spark, data_dir, params, train_params, "trained_history"))
    return save_version(weights_to_table(spark, result.weights),
                        _trained_dir(spark, data_dir, params, train_params, "trained_weights"), WEIGHTS_SCHEMA)


@temporary_tables()
def train_vae(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT,
              train_params: TrainParams = TrainParams()) -> DataFrame:
    """Train on the training sessions for a fixed number of epochs; write weights and loss history."""
    return _train(vae_inputs(spark, data_dir, params), data_dir, train_params)


def _trained_weights(inputs: VaeInputs, data_dir: str, train_params: TrainParams) -> DataFrame:
    """The weights that ``train_vae`` saved for these tables; trained now if there are none."""
    spark, params = inputs.build.spark, inputs.params
    saved = current_version(spark, _trained_dir(spark, data_dir, params, train_params, "trained_weights"))
    return spark.read.schema(WEIGHTS_SCHEMA).parquet(saved) if saved else _train(inputs, data_dir, train_params)


def recommend_unseen_tours(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT,
                           train_params: TrainParams = TrainParams()) -> DataFrame:
    """For each narrative the 10 tours it lacks that the trained model finds most probable."""
    inputs = vae_inputs(spark, data_dir, params)
    weights = _trained_weights(inputs, data_dir, train_params)
    scored = inputs.scored(with_modes(inputs.sessions(), ["per_item"]), ["top_k"], weights, top_k=params.similarity.k,
                           unseen_only=True)
    return _ranked_tours(scored, inputs)


@temporary_tables()
def evaluate_trained_vae(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT,
                         train_params: TrainParams = TrainParams()) -> DataFrame:
    """How well the trained model recovers the tours of each train and test session.

    The figures pooled over each side's sessions are written beside them, as ``evaluation_pooled``.
    """
    inputs = vae_inputs(spark, data_dir, params)
    weights = _trained_weights(inputs, data_dir, train_params)
    keys = ["side", *KEYS]
    sessions = with_modes(inputs.sessions(inputs.build.train_test_narratives, keys), ["per_item"])
    found = inputs.scored(sessions, ["reconstruct"], weights, keys)
    sizes = found.select(
        *keys, F.size("actual_indices").alias("n_actual"), F.size("predicted_indices").alias("n_predicted"),
        F.size(F.array_intersect("actual_indices", "predicted_indices")).alias("n_hits"))
    ratio = lambda divisor: F.when(F.col(divisor) > 0, F.col("n_hits") / F.col(divisor)).otherwise(0.0)
    rated = {"precision": ratio("n_predicted"), "recall": ratio("n_actual")}
    evaluation = save_version(sizes.withColumns(rated), _trained_dir(spark, data_dir, params, train_params, "evaluation"))
    pooled = evaluation.groupBy("side").agg(*[F.sum(c).alias(c) for c in ("n_actual", "n_predicted", "n_hits")])
    save_version(pooled.withColumns(rated), _trained_dir(spark, data_dir, params, train_params, "evaluation_pooled"))
    return evaluation


@temporary_tables()
def carry_over_vae_weights(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT,
                           old_dates: tuple[str, str] = ("2024-03-01", "2024-03-31"),
                           new_dates: tuple[str, str] = ("2024-04-01", "2024-04-30")) -> DataFrame:
    """The weights of one date range fitted to the vocabulary of another, written as a table of their own.

    The stand-in weights take the place of the old range's trained ones.
    """
    old, new = (
        DatasetBuild(spark, TableLayout(data_dir), params.dataset.with_(start_date=start, end_date=end)).vocabulary
        for start, end in (old_dates, new_dates))
    weights = init_weights(spark, old.count() + 1, params.vae)
    path = job_dir(spark, data_dir, (params, old_dates, new_dates), "vae", "carried_over_weights")
    return save_version(carry_over_weights(weights, old, new, new.count() + 1, params.vae), path, WEIGHTS_SCHEMA)


@temporary_tables()
def train_vae_early_stopping(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT,
                             train_params: TrainParams = TrainParams(epochs=100)) -> DataFrame:
    """Train with validation on the test sessions after every epoch; stop when recall stalls; keep the two best."""
    inputs = vae_inputs(spark, data_dir, params)
    result = _train_until_stale(inputs, _split_sessions(inputs, "train"), _split_sessions(inputs, "test"), train_params)
    # All saved epochs take the place of those of an earlier run together.
    saved = [weights_to_table(spark, weights).withColumn("epoch", F.lit(epoch)) for epoch, weights in result.saved.items()]
    if saved:
        save_version(reduce(DataFrame.unionByName, saved), job_dir(spark, data_dir, params, "vae", "best_weights"),
                     partition_by=["epoch"])
    return _write_epochs(spark, result, train_params, job_dir(spark, data_dir, params, "vae", "early_stop_history"))


def _train_until_stale(inputs: VaeInputs, training: DataFrame, validation: DataFrame, train_params: TrainParams) -> TrainResult:
    spark = inputs.build.spark
    return train(spark, training, inputs.matrix, inputs.weights, inputs.params.vae, train_params,
                 validation=validation, keys=KEYS)


def _write_epochs(spark: SparkSession, result: TrainResult, train_params: TrainParams, path: str) -> DataFrame:
    """One row per epoch with its figures and whether its weights were saved, as read back from below ``path``."""
    rows = [(r.epoch, r.mean_loss, r.precision, r.recall) for r in result.history]
    history = best_epochs_table(
        spark.createDataFrame(rows, "epoch int, mean_loss double, precision double, recall double"),
        train_params.n_saved,
    ).select("epoch", "mean_loss", "precision", "recall", "saved")
    return save_version(history, path)


@temporary_tables()
def learn_tour_embeddings(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT,
                          train_params: TrainParams = TrainParams(epochs=100), content_table: str | None = None) -> DataFrame:
    """The whole learning job: write the dataset, train on it, and embed every described tour with the best model.

    ``content_table`` names a catalog table with one clean description vector per
    tour; without it, the vectors in ``data_dir`` are cleaned and published as one.
    The dataset, the best epoch's weights and the figures of all epochs are
    written below one folder. Tours outside the vocabulary are embedded too, with
    a null ``tour_index``. Without a training session there is no model and no row.
    """
    base = _trained_dir(spark, data_dir, params, (train_params, content_table), "tour_embeddings")
    layout = TableLayout(data_dir)
    dataset = prepare_dataset(spark, layout, f"{base}/dataset", params.dataset)
    if content_table is None:
        content_table = f"tour_content_{base.rpartition('/')[2]}"
        with new_version(spark, f"{base}/content") as path:
            clean_tour_content(spark, data_dir, params).write.mode("overwrite").option("path", path).saveAsTable(content_table)
    training, validation = (dataset.side_narratives(spark, side) for side in ("train", "test"))
    if training.isEmpty():
        return spark.createDataFrame([], "tour_id bigint, tour_index int, embedding array<double>")
    vocabulary, content = dataset.vocabulary(spark), read_content_embeddings(spark, content_table)
    inputs = _inputs(DatasetBuild(spark, layout, params.dataset), vocabulary, content, params)
    result = _train_until_stale(inputs, inputs.sessions(training), inputs.sessions(validation), train_params)
    _write_epochs(spark, result, train_params, f"{base}/epochs")
    best = result.saved[min(best_epochs(result.history, 1))]
    save_version(weights_to_table(spark, best), f"{base}/weights")
    embedded = embed_descriptions(content, best)
    return join_dimension(embedded, vocabulary_tours(vocabulary), "tour_id", "left", n_rows=inputs.n - 1).select(
        "tour_id", F.col("tour_index").cast("int").alias("tour_index"), "embedding")


def vae_session_embeddings(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT,
                           train_params: TrainParams = TrainParams()) -> DataFrame:
    """Each narrative's 20-value latent mean under weights trained on the training sessions.

    This is the session embedding the model exports: every narrative encoded
    (content mode per_item) with the saved trained weights, including the
    trained content layers.
    """
    inputs = vae_inputs(spark, data_dir, params)
    weights = _trained_weights(inputs, data_dir, train_params)
    sessions = with_modes(inputs.sessions(), ["per_item"])
    return inputs.scored(sessions, ["latent"], weights).select(
        *KEYS, F.col("mu").alias("embedding")
    )
