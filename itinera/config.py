"""Parameters of the dataset, Word2Vec and VAE jobs.

Defaults are the production values: a tour must have been viewed by at least
500 distinct visitors to enter the vocabulary, a session needs at least 20 tour
views to become a narrative, and one tenth of visitors and tours go to the test
side of the split. Every job takes these objects, so smaller data can use
smaller thresholds without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Event names that produce narrative tokens.
TOUR_VIEW_EVENT = "ActivityDetailPageRequest"
DESTINATION_VIEW_EVENT = "DestinationPageRequest"

# Columns that identify a session; NULL in any of them is a value of its own.
SESSION_KEY = ("platform", "locale_code", "visitor_id", "session_id")

# Columns of the flat click table, in order.
CLICK_COLUMNS = (
    "timestamp",
    "platform",
    "visitor_id",
    "session_id",
    "locale_code",
    "date",
    "event_name",
    "tour_id",
    "location_type",
    "location_id",
)

# Fields of one collected event inside a narrative.
EVENT_FIELDS = ("tour_id", "location_id", "location_type", "event_name")


@dataclass(frozen=True)
class DatasetParams:
    """What the dataset job keeps and how it splits."""

    start_date: str = "2024-03-01"
    end_date: str = "2024-04-30"
    min_visitors_per_tour: int = 500
    min_narrative_size: int = 20
    test_ratio: float = 0.1
    split_seed: int = 42
    # Location views are filtered by date too; False reads their whole history.
    filter_location_dates: bool = True

    def with_(self, **changes) -> "DatasetParams":
        return replace(self, **changes)


@dataclass(frozen=True)
class ContentParams:
    """Shape of the precomputed tour description vectors."""

    dimension: int = 768


@dataclass(frozen=True)
class Word2VecParams:
    """Skip-gram settings; the defaults are Spark's except size and min count."""

    vector_size: int = 300
    min_count: int = 20
    window_size: int = 5
    max_iter: int = 1
    step_size: float = 0.025
    max_sentence_length: int = 1000
    # Tasks that train side by side and are combined; vectors depend on it. One makes a fit repeat exactly,
    # very large corpora need more than the default.
    num_partitions: int = 8
    seed: int = 42


@dataclass(frozen=True)
class VaeParams:
    """Layer sizes and optimiser settings of the content-aware VAE."""

    content_dim: int = 768
    item_dim: int = 300
    hidden_dim: int = 256
    latent_dim: int = 20
    learning_rate: float = 1e-3
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    threshold: float = 0.5
    # 'per_item' gives each visited slot its own content score; 'first_item'
    # gives every visited slot the score of the session's lowest index.
    content_mode: str = "per_item"
    seed: int = 7
    # Upper bound on the float64 cells of one decoder block inside a task.
    max_block_cells: int = 4_000_000
    # Slots of the two catalogue-wide layers that a scoring task holds at once, and about how many sessions.
    block_slots: int = 16_384
    group_sessions: int = 20_000
    # Largest model, in bytes, that the driver and each task hold while training.
    max_broadcast_bytes: int = 2_000_000_000


@dataclass(frozen=True)
class SimilarityParams:
    """Top-k cosine neighbour search."""

    k: int = 10
    # Vectors per block of the blocked exact search.
    block_size: int = 2048
    # Approximate search: clusters and how many of them each query probes.
    n_clusters: int = 0  # 0 chooses about sqrt(n) clusters
    n_probe: int = 16  # the same at every catalogue size
    seed: int = 11


@dataclass(frozen=True)
class JobParams:
    """Everything a full run needs, grouped."""

    dataset: DatasetParams = field(default_factory=DatasetParams)
    content: ContentParams = field(default_factory=ContentParams)
    word2vec: Word2VecParams = field(default_factory=Word2VecParams)
    vae: VaeParams = field(default_factory=VaeParams)
    similarity: SimilarityParams = field(default_factory=SimilarityParams)
