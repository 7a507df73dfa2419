"""The model container (network, weights and tokenizer) and its single-file serialization."""

import io
import json
from dataclasses import asdict, dataclass

import numpy as np

from hostsieve.learning.linear import LinearNetwork
from hostsieve.learning.tokenizers import Tokenizer
from hostsieve.sources import files

MODEL_SUFFIX = ".npz"

# Cap the number of weights, because every worker holds its own copy of those it uses.
MAX_WEIGHTS = 2**27


@dataclass(frozen=True, eq=False)
class Model:
    """A text classifier for one `dataset`. Once trained, `split` is the digest of its saved data split."""

    dataset: str
    tokenizer: Tokenizer
    network: LinearNetwork
    weights: np.ndarray
    split: str | None = None

    def __post_init__(self):
        if self.network.size > MAX_WEIGHTS:
            raise ValueError(
                f"a model may have {MAX_WEIGHTS} weights, not {self.network.size}"
            )

    def description(self) -> dict:
        """Return the model's metadata: every field except the weights."""
        configs = {"tokenizer": asdict(self.tokenizer), "network": asdict(self.network)}
        return {"dataset": self.dataset, "split": self.split, **configs}


def create_untrained_model(
    dataset: str, tokenizer: Tokenizer, network: LinearNetwork = LinearNetwork()
) -> Model:
    return Model(dataset, tokenizer, network, np.zeros(network.size, np.float32))


def save_model(model: Model, path: str, **notes) -> None:
    """Write a NumPy archive with the weights and a JSON header, including any extra metadata in `notes`."""
    archive = io.BytesIO()
    np.savez(
        archive,
        weights=model.weights,
        header=json.dumps(model.description() | {"notes": notes}),
    )
    files.write_bytes(path, archive.getvalue())


def load_model(path: str) -> tuple[Model, dict]:
    """Load a saved model and its `notes` metadata."""
    with np.load(io.BytesIO(files.read_bytes(path))) as archive:
        header = json.loads(archive["header"].item())
        weights = archive["weights"]
    tokenizer = Tokenizer(**header["tokenizer"])
    network = LinearNetwork(**header["network"])
    return (
        Model(header["dataset"], tokenizer, network, weights, header["split"]),
        header["notes"],
    )


def get_output_root(model_path: str) -> str:
    """Return ROOT, the output directory holding the vocabularies, for a model at 'ROOT/models/KIND/NAME'."""
    return model_path.rstrip("/").rsplit("/", 3)[0]
