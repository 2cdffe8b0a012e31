"""Name templates and status constants for hyperparameter searches, models and endpoints."""

# Run and search statuses handled by the pipeline.
COMPLETED = "Completed"
IN_PROGRESS = "InProgress"
STOPPED = "Stopped"
FAILED = "Failed"

# Name templates: search (owner, UTC launch time), model artifact (run name), model group and endpoint (owner).
SEARCH_NAME = "%s-hptuning-%s"
MODEL_PATH = "models/%s/output/model.tar.gz"
MODEL_GROUP = "%s-model-package"
ENDPOINT = "%s-deployed"
