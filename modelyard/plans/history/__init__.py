"""Run history reports and model registry maintenance."""

from modelyard.plans.history.registry import (
    import_model,
    latest_versions_by_stage,
    production_lineage,
    promote_versions,
    register_model,
    register_models_by_address,
    register_pending_models,
)
from modelyard.plans.history.runs import (
    best_run_per_experiment,
    parameter_comparison,
    run_details,
    runs_overview,
    search_experiments,
    search_experiments_by_tag,
    typed_run_params,
)

__all__ = [
    "best_run_per_experiment",
    "import_model",
    "latest_versions_by_stage",
    "parameter_comparison",
    "production_lineage",
    "promote_versions",
    "register_model",
    "register_models_by_address",
    "register_pending_models",
    "run_details",
    "runs_overview",
    "search_experiments",
    "search_experiments_by_tag",
    "typed_run_params",
]
