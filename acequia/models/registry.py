"""Model registry: validates model tables and loads models for scoring in size-limited batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.domain import FEATURES
from acequia.errors import ModelError
from acequia.functions.numeric import all_not_null
from acequia.models.trees import TASKS, Model, Record
from acequia.operators.frames import create_literal_df, missing_columns
from acequia.sources import schemas
from acequia.sources.readers import read_parquet

# Maximum total serialised size of the models sent to the executors in one batch.
MAX_BROADCAST_BYTES = 128 * 2**20

SCALER_COLUMNS = ("scaler_means", "scaler_scales")
HEADER_COLUMNS = ("model_id", "features", *SCALER_COLUMNS, "status_base", "volume_base")
NODE_COLUMNS = (
    "task",
    "tree_index",
    "node_id",
    "is_leaf",
    "feature",
    "threshold",
    "leaf_value",
    "left_id",
    "right_id",
)


@dataclass(frozen=True)
class Registry:
    """A table with one complete model per row, plus each model's size in bytes, keyed by model id."""

    records: DataFrame
    sizes: Mapping[int, int]
    build: Callable[[Record], Model]
    max_bytes: int = MAX_BROADCAST_BYTES
    # Cache of the last loaded batch, shared with filtered registries so that a stream loads its models once.
    loaded: dict[tuple[int, ...], dict[int, Model]] = field(default_factory=dict)

    @property
    def ids(self) -> list[int]:
        """The model ids, oldest first."""
        return sorted(self.sizes)

    @property
    def newest_id(self) -> int:
        """The highest model id."""
        return max(self.sizes)

    def newest(self) -> "Registry":
        """Return a registry containing only the latest model."""
        return self.only([self.newest_id])

    def only(self, ids: list[int]) -> "Registry":
        """Return a registry filtered to the given model ids."""
        records = self.records.filter(F.col("model_id").isin(ids))
        return replace(
            self,
            records=records,
            sizes={model_id: self.sizes[model_id] for model_id in ids},
        )

    def newest_model(self) -> Model:
        """Load the latest model for use in Spark tasks."""
        return next(self.newest().shipments())[self.newest_id]

    def newest_scaler(self) -> tuple[dict[str, float], dict[str, float]]:
        """Return the latest model's scaler means and scales, keyed by feature."""
        means, scales = (
            self.newest().records.select("scaler_means", "scaler_scales").first()
        )
        return dict(zip(FEATURES, means)), dict(zip(FEATURES, scales))

    def id_table(self) -> DataFrame:
        """Return the model ids as a DataFrame, for reports that list every model."""
        return create_literal_df(
            self.records.sparkSession,
            [[model_id] for model_id in self.ids],
            "model_id bigint",
        )

    def shipments(self) -> Iterator[dict[int, Model]]:
        """Yield all models, keyed by id, in batches of at most `max_bytes`."""
        batch_ids, batch_bytes = [], 0
        for model_id in self.ids:
            if self.sizes[model_id] > self.max_bytes:
                raise ModelError(
                    f"model {model_id} alone is larger than {self.max_bytes} bytes"
                )
            if batch_bytes + self.sizes[model_id] > self.max_bytes:
                yield self._load(batch_ids)
                batch_ids, batch_bytes = [], 0
            batch_ids.append(model_id)
            batch_bytes += self.sizes[model_id]
        yield self._load(batch_ids)

    def _load(self, ids: list[int]) -> dict[int, Model]:
        if (models := self.loaded.get(tuple(ids))) is None:
            models = {
                record["model_id"]: self.build(record)
                for record in self.only(ids).records.collect()
            }
            for model_id, model in models.items():
                if model.last_feature() >= len(FEATURES):
                    raise ModelError(
                        f"model {model_id} splits on f{model.last_feature()}, which is not a feature"
                    )
            self.loaded.clear()
            self.loaded[tuple(ids)] = models
        return models


def read_models(spark: SparkSession, path: str) -> Registry:
    """Read the bundle table at `path` into a registry."""
    return load_models_from_bundles(read_parquet(spark, path, schemas.MODEL_BUNDLES))


def load_models_from_bundles(bundles: DataFrame) -> Registry:
    """Build a registry from a bundle table. Raises `ModelError` if a model lacks an ensemble, scaler or feature list."""
    ensemble_columns = [f"{task}_trees" for task in TASKS]
    _require_model_columns(bundles, [*HEADER_COLUMNS, *ensemble_columns])
    has_trees = reduce(and_, (F.array_size(name) > 0 for name in ensemble_columns))
    return _build_registry(
        bundles.select(*HEADER_COLUMNS, *ensemble_columns), has_trees, Model.from_bundle
    )


def load_models_from_export(headers: DataFrame, nodes: DataFrame) -> Registry:
    """Build a registry from an exported header table (one row per model) and node table."""
    _require_model_columns(headers, HEADER_COLUMNS)
    model_nodes_df = nodes.groupBy("model_id").agg(
        F.collect_list(F.struct(*NODE_COLUMNS)).alias("nodes")
    )
    has_trees = reduce(and_, (F.array_contains("nodes.task", task) for task in TASKS))
    return _build_registry(
        headers.select(*HEADER_COLUMNS).join(model_nodes_df, "model_id", "left"),
        has_trees,
        Model.from_export,
    )


def _require_model_columns(records: DataFrame, required_columns: Sequence[str]) -> None:
    if missing := missing_columns(records, required_columns):
        raise ModelError(f"the models lack {', '.join(missing)}")


def _build_registry(
    records: DataFrame, has_trees: Column, build_model: Callable[[Record], Model]
) -> Registry:
    checks = {
        "the feature list": F.col("features") == F.lit(list(FEATURES)),
        "the scaler": reduce(
            and_, (F.array_size(name) == len(FEATURES) for name in SCALER_COLUMNS)
        ),
        "an ensemble": has_trees & all_not_null("status_base", "volume_base"),
    }
    serialised_size = F.octet_length(F.to_json(F.struct(*records.columns)))
    sizes = {}
    for model_id, n_bytes, *check_results in records.select(
        "model_id", serialised_size, *checks.values()
    ).collect():
        if missing := [
            component for component, passed in zip(checks, check_results) if not passed
        ]:
            raise ModelError(f"model {model_id} lacks {' and '.join(missing)}")
        sizes[model_id] = n_bytes
    if not sizes:
        raise ModelError("there is no model")
    return Registry(records, sizes, build_model)
