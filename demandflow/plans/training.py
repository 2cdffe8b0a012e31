"""Training jobs that fit, validate and save models, and run hyperparameter searches."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import asc_nulls_last, bool_or, col, row_number, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandflow.boosting.model import Model
from demandflow.boosting.settings import (
    DEFAULT_SETTINGS,
    MAX_TRIAL_SECONDS,
    MAX_TRIALS,
    SEARCH_RANGES,
    Settings,
)
from demandflow.boosting.trainer import NoExamplesError, fit, fit_within
from demandflow.boosting.tuning import most_promising, spread_settings
from demandflow.functions.metrics import (
    OBJECTIVE,
    TRAIN_MAE,
    VALIDATION_MAE,
    get_metric,
)
from demandflow.functions.naming import COMPLETED, FAILED, SEARCH_NAME, STOPPED
from demandflow.operators.diagnostics import compute_validation_errors
from demandflow.schema import TRAIN, VALIDATION
from demandflow.sources.models import RUNS_SCHEMA, ModelStore

logger = logging.getLogger(__name__)

DEFAULT_OWNER = "retail"

_EMPTY_VALIDATION_METRICS = Row(n_validation=0, validation_mae=None, baseline_mae=None)

RunRecord = dict[str, object]


@dataclass(frozen=True)
class SearchLaunch:
    """Owner and start time of a search. ``search_id`` is the UTC timestamp as ``yyyyMMddHHmmss``."""

    owner: str = DEFAULT_OWNER
    search_id: int = field(
        default_factory=lambda: int(f"{datetime.now(UTC):%Y%m%d%H%M%S}")
    )

    @property
    def search_name(self) -> str:
        """The name of the search."""
        return SEARCH_NAME % (self.owner, self.search_id)


@dataclass(frozen=True)
class SearchPlan:
    """Trial budget and parallelism of a hyperparameter search.

    The first ``n_spread`` trials are sampled across the search space and fitted ``n_parallel`` at a time. Each later
    trial is chosen based on the errors of all previous ones. ``base`` supplies the settings that are not tuned.
    """

    n_trials: int = MAX_TRIALS
    n_spread: int = MAX_TRIALS
    n_parallel: int = MAX_TRIALS
    base: Settings = DEFAULT_SETTINGS
    trial_seconds: float = MAX_TRIAL_SECONDS

    def __post_init__(self) -> None:
        if not 1 <= self.n_spread <= self.n_trials or self.n_parallel < 1:
            raise ValueError(
                f"Invalid {self}: n_spread must be from 1 to n_trials, and n_parallel at least 1"
            )


class Trial(NamedTuple):
    """Hyperparameter values and training time limit for one trial."""

    values: Mapping[str, float]
    seconds: float = MAX_TRIAL_SECONDS


def train(
    examples: DataFrame,
    settings: Mapping[str, Settings],
    store: ModelStore,
    dictionaries: DataFrame | None = None,
) -> dict[str, Model]:
    """Fit one model per run name on the training examples, save it, and evaluate it on the validation examples.

    The runs table is written last, so every recorded run has a complete model. A model that an interrupted
    call saved but did not record is reused instead of refitted.
    """
    launch = SearchLaunch()
    started_at = datetime.now(UTC)
    models = _load_unrecorded_models(store, settings)
    if pending := {
        name: config for name, config in settings.items() if name not in models
    }:
        fitted = fit(examples.where(col("channel") == TRAIN), pending)
        store.save(fitted, dictionaries)
        models |= fitted
    outcomes = _validate_models(examples, models, store)
    records = [
        _build_run_record(
            launch, name, trial_id, _get_tuned_hyperparameters(config), started_at
        )
        | outcomes[name]
        for trial_id, (name, config) in enumerate(settings.items(), start=1)
    ]
    _append_run_records(store, records)
    return models


def train_single_model(
    examples: DataFrame,
    store: ModelStore,
    run_name: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> Model:
    """Fit, validate and save a single model."""
    return train(examples, {run_name: settings}, store)[run_name]


def read_run_metrics(store: ModelStore) -> DataFrame:
    """Read the stored runs, adding their metrics as ``train_mae`` and ``validation_mae`` columns."""
    return store.runs.read().withColumns(
        {
            "train_mae": get_metric(TRAIN_MAE),
            "validation_mae": get_metric(VALIDATION_MAE),
        }
    )


def search(
    examples: DataFrame,
    store: ModelStore,
    plan: SearchPlan = SearchPlan(),
    owner: str = DEFAULT_OWNER,
    dictionaries: DataFrame | None = None,
) -> DataFrame:
    """Run a hyperparameter search according to ``plan``. See :func:`run_trials` for trial execution and output."""
    trials = [
        Trial(_get_tuned_hyperparameters(config), plan.trial_seconds)
        for config in spread_settings(plan.base, plan.n_spread)
    ]
    while True:
        runs = run_trials(
            examples, store, trials, plan.base, owner, dictionaries, plan.n_parallel
        )
        if len(trials) == plan.n_trials:
            return runs
        completed = (
            runs.where((col("trial") <= len(trials)) & (col("status") == COMPLETED))
            .orderBy("trial")
            .collect()
        )
        if completed:
            evaluated_configs = [
                replace(plan.base, **trials[run.trial - 1].values) for run in completed
            ]
            next_config = most_promising(
                plan.base, evaluated_configs, [run.validation_mae for run in completed]
            )
        else:
            next_config = spread_settings(plan.base, len(trials) + 1)[-1]
        trials.append(
            Trial(_get_tuned_hyperparameters(next_config), plan.trial_seconds)
        )


def run_trials(
    examples: DataFrame,
    store: ModelStore,
    trials: Sequence[Trial],
    base: Settings = DEFAULT_SETTINGS,
    owner: str = DEFAULT_OWNER,
    dictionaries: DataFrame | None = None,
    n_parallel: int = MAX_TRIALS,
) -> DataFrame:
    """Run the given trials as the store's search, and return the runs with ``is_best`` and ``search_status``.

    A trial ends as ``Completed``, ``Stopped`` (timed out) or ``Failed``. The last two include a ``reason`` and
    never abort other trials. The search name is persisted first and each trial is recorded as it finishes, so a
    restart keeps the name and skips finished trials. If no trial completes, the search fails and has no best trial.
    """
    for channel in (TRAIN, VALIDATION):
        if examples.where(col("channel") == channel).isEmpty():
            raise NoExamplesError(f"The {channel} channel has no usable line")
    launch = _get_or_create_launch(store, owner)
    finished = {run.trial for run in store.runs.read().select("trial").collect()}
    pending = [
        trial_id for trial_id in range(1, len(trials) + 1) if trial_id not in finished
    ]
    for start in range(0, len(pending), n_parallel):
        trial_ids = {
            f"{launch.search_name}-{trial_id:03d}": trial_id
            for trial_id in pending[start : start + n_parallel]
        }
        batch = {name: trials[trial_id - 1] for name, trial_id in trial_ids.items()}
        started_at = datetime.now(UTC)
        with closing(
            _execute_trials(examples, store, batch, base, dictionaries)
        ) as outcomes:
            for name, outcome in outcomes:
                params = _get_tuned_hyperparameters(base) | batch[name].values
                _append_run_records(
                    store,
                    [
                        _build_run_record(
                            launch, name, trial_ids[name], params, started_at
                        )
                        | outcome
                    ],
                )

    search_window = Window.partitionBy("search_id")
    is_completed = col("status") == COMPLETED
    rank = row_number().over(
        search_window.orderBy(asc_nulls_last("validation_mae"), "trial")
    )
    status = when(bool_or(is_completed).over(search_window), COMPLETED).otherwise(
        FAILED
    )
    return read_run_metrics(store).withColumns(
        {"is_best": is_completed & (rank == 1), "search_status": status}
    )


def _get_or_create_launch(store: ModelStore, owner: str) -> SearchLaunch:
    if store.launch.exists():
        return SearchLaunch(*store.launch.read().first())
    launch = SearchLaunch(owner)
    store.launch.write(
        store.spark.createDataFrame(pa.Table.from_pylist([vars(launch)]))
    )
    return launch


def _execute_trials(
    examples: DataFrame,
    store: ModelStore,
    trials: Mapping[str, Trial],
    base: Settings,
    dictionaries: DataFrame | None,
) -> Iterator[tuple[str, RunRecord]]:
    """Yield each trial's outcome as it finishes. A completed trial's model is saved before its outcome is yielded."""
    settings = {}
    for name, trial in trials.items():
        try:
            settings[name] = replace(base, **trial.values)
        except ValueError as error:
            yield name, _build_failure_record(name, error)
    recovered_models = _load_unrecorded_models(store, settings)
    yield from _validate_models(examples, recovered_models, store).items()

    pending = {
        name: config
        for name, config in settings.items()
        if name not in recovered_models
    }
    timeouts = {name: trial.seconds for name, trial in trials.items()}
    for results in _fit_with_failure_isolation(
        examples.where(col("channel") == TRAIN), pending, timeouts
    ):
        models = {
            name: result
            for name, result in results.items()
            if isinstance(result, Model)
        }
        if models:
            store.save(models, dictionaries)
        yield from _validate_models(examples, models, store).items()
        for name in results.keys() - models.keys():
            timeout_record = {
                "status": STOPPED,
                "reason": f"Reached its limit of {timeouts[name]:g} seconds",
            }
            yield name, (
                timeout_record
                if results[name] is None
                else _build_failure_record(name, results[name])
            )


def _fit_with_failure_isolation(
    examples: DataFrame, settings: Mapping[str, Settings], seconds: Mapping[str, float]
) -> Iterator[Mapping[str, Model | Exception | None]]:
    """Fit runs in shared passes over the data. On failure, retry each unfinished run alone to isolate the error."""
    pending = dict(settings)
    try:
        for results in fit_within(examples, settings, seconds) if settings else ():
            pending = {
                name: config for name, config in pending.items() if name not in results
            }
            yield results
    except Exception as error:
        if len(settings) == 1:
            yield dict.fromkeys(pending, error)
        else:
            for name, config in pending.items():
                yield from _fit_with_failure_isolation(
                    examples, {name: config}, seconds
                )


def _build_failure_record(run_name: str, error: Exception) -> RunRecord:
    logger.warning("Trial %s failed: %s", run_name, error)
    return {"status": FAILED, "reason": f"{type(error).__name__}: {error}"}


def _load_unrecorded_models(
    store: ModelStore, settings: Mapping[str, Settings]
) -> dict[str, Model]:
    """Load saved models that match the given run names and settings but are not yet in the runs table."""
    saved_names = list(store.paths(settings))
    if not saved_names:
        return {}
    recorded_names = {
        run.run_name
        for run in store.runs.read().where(col("run_name").isin(saved_names)).collect()
    }
    models = {
        name: store.load(name) for name in saved_names if name not in recorded_names
    }
    return {
        name: model
        for name, model in models.items()
        if model.settings == settings[name]
    }


def _validate_models(
    examples: DataFrame, models: Mapping[str, Model], store: ModelStore
) -> dict[str, RunRecord]:
    """Evaluate saved models on the validation examples and return their outcomes by run name."""
    if not models:
        return {}
    errors = {
        row.run_name: row
        for row in compute_validation_errors(models, examples).collect()
    }
    paths = store.paths(models)
    outcomes = {}
    for name, model in models.items():
        val_metrics = errors.get(name, _EMPTY_VALIDATION_METRICS)
        metrics = {TRAIN_MAE: model.train_mae} | dict.fromkeys(
            (VALIDATION_MAE, OBJECTIVE), val_metrics.validation_mae
        )
        outcomes[name] = {
            "status": COMPLETED,
            "model_path": paths[name],
            "n_train": model.n_train,
            "n_validation": val_metrics.n_validation,
            "baseline_mae": val_metrics.baseline_mae,
            "metrics": list(metrics.items()),
        }
    return outcomes


def _get_tuned_hyperparameters(settings: Settings) -> dict[str, float]:
    return {name: getattr(settings, name) for name in SEARCH_RANGES}


def _build_run_record(
    launch: SearchLaunch,
    run_name: str,
    trial: int,
    params: Mapping[str, float],
    started_at: datetime,
) -> RunRecord:
    timestamps = {"started_at": started_at, "ended_at": datetime.now(UTC)}
    return {
        "run_name": run_name,
        "trial": trial,
        "search_name": launch.search_name,
        **vars(launch),
        **params,
        **timestamps,
    }


def _append_run_records(store: ModelStore, records: list[RunRecord]) -> None:
    table = pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(RUNS_SCHEMA))
    )
    store.runs.append(store.spark.createDataFrame(table).coalesce(1))
