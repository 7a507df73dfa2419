"""Early-stopping state of a training run, and the artifacts it writes to the output directory.

logs/KIND/TASK_MODEL_STAMP.csv            one row per epoch
models/KIND/TASK_MODEL_STAMP_BEST.npz     overwritten whenever the monitored metric improves
models/KIND/TASK_MODEL_STAMP_FINAL.npz    written when the run finishes
progress/KIND/TASK_MODEL_DIGEST.npz       the last completed epoch, used to resume
splits/digest=DIGEST                      training and holdout split assignments
"""

import hashlib
import json
import logging
import math
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime

from hostsieve.conventions import MONITORS
from hostsieve.learning.models import MODEL_SUFFIX, Model, load_model, save_model
from hostsieve.learning.optimizer import TrainingSettings
from hostsieve.sources import files
from hostsieve.sources.run_logs import append_epochs, new_run_id

logger = logging.getLogger(__name__)


@dataclass
class Run:
    """A training run. `name` has the form 'KIND/TASK_MODEL'; `model` and `history` are updated after each epoch."""

    name: str
    model: Model
    settings: TrainingSettings
    run_id: str = field(default_factory=new_run_id)
    history: list[dict] = field(default_factory=list)
    root: str = field(init=False)
    _progress_path: str = field(init=False)

    @property
    def best(self) -> dict:
        """The metrics of the last epoch that improved, or of the latest epoch if none did."""
        return next(
            (epoch for epoch in reversed(self.history) if epoch["improved"]),
            self.history[-1],
        )

    @property
    def is_finished(self) -> bool:
        last_improved = max(
            (epoch["epoch"] for epoch in self.history if epoch["improved"]), default=0
        )
        return len(self.history) >= min(
            self.settings.epochs, last_improved + self.settings.patience
        )

    @property
    def log_path(self) -> str:
        return f"logs/{self.name}_{self.run_id}.csv"

    def checkpoint(self, stage: str = "BEST") -> str:
        return f"{self.root}/models/{self.name}_{self.run_id}_{stage}{MODEL_SUFFIX}"

    def start_or_resume(self, root: str, split: str) -> None:
        """Resume the run in `root` with the same data, initial model and settings, or start a new one."""
        self.model = replace(self.model, split=split)
        description = self.model.description()
        if self.model.tokenizer.strategy != "subword":
            # Omit the vocabulary: the split determines its contents, but its name also depends on runs sharing its table.
            description["tokenizer"]["vocabulary"] = None
        config_json = json.dumps([description, asdict(self.settings)])
        digest = hashlib.sha256(
            config_json.encode() + self.model.weights.tobytes()
        ).hexdigest()[:16]
        self.root, self._progress_path = (
            root,
            f"{root}/progress/{self.name}_{digest}{MODEL_SUFFIX}",
        )
        if files.exists(self._progress_path):
            self.model, metadata = load_model(self._progress_path)
            self.run_id, self.history = metadata["run_id"], metadata["history"]
            logger.info(
                "%s has %d finished epochs already", self.name, len(self.history)
            )
            self._publish()
        else:
            self._save_progress()

    def finish_epoch(self, model: Model, metrics: dict) -> None:
        """Check whether the monitored metric improved and save the results. Writing the progress file commits the epoch."""
        metric_name, sign = MONITORS[self.settings.monitor]
        best_value = min(
            (sign * epoch[metric_name] for epoch in self.history if epoch["improved"]),
            default=math.inf,
        )
        improved = sign * metrics[metric_name] < best_value
        epoch = {"epoch": len(self.history) + 1, **metrics, "improved": improved}
        logger.info("%s: %s", self.name, epoch)

        self.model = model
        self.history.append(epoch | {"logged_at": datetime.now(UTC).isoformat()})
        if improved:
            save_model(model, self.checkpoint("BEST"), **epoch)
        self._save_progress()
        self._publish()

    def _save_progress(self) -> None:
        save_model(
            self.model, self._progress_path, run_id=self.run_id, history=self.history
        )

    def _publish(self) -> None:
        """Sync the log and the final checkpoint with the saved progress."""
        epochs = [
            epoch
            | {
                "run_id": self.run_id,
                "logged_at": datetime.fromisoformat(epoch["logged_at"]),
            }
            for epoch in self.history
        ]
        append_epochs(self.root, self.log_path, epochs)
        if self.is_finished and not files.exists(self.checkpoint("FINAL")):
            save_model(self.model, self.checkpoint("FINAL"), **self.history[-1])
