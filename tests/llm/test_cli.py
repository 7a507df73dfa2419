"""End-to-end test of the corpus CLI on synthetic text. Each command reads the previous command's output."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from hostsieve.llm import queries
from hostsieve.llm.cli import main
from hostsieve.llm.token_ids import read_tokenizer_definition
from tests.llm.made_up import generate_words


def text(seed, word_count=60):
    return " ".join(
        f"the {word}" if i % 5 == 0 else word
        for i, word in enumerate(generate_words(seed, word_count))
    )


def test_cli_converts_raw_corpus_to_packed_sequences(spark, tmp_path):
    texts = [
        text(0),
        text(0),
        text(0) + " more",
        f"{text(1)} {text(0)}",
        f"{text(2)} ann@mail.example",
    ]
    texts += [f"{text(3)}. You stupid idiot!", "too short"]
    doc_ids = list(range(len(texts)))
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts, "source": ["web"] * len(doc_ids)}),
        tmp_path / "0",
    )
    pq.write_table(
        pa.table({"doc_id": doc_ids, "quality": [1] * len(doc_ids)}),
        tmp_path / "labels",
    )
    (tmp_path / "weights.csv").write_text("source,weight\nweb,1\n")
    commands = [
        *(
            "filter-rules",
            f"filter-quality --labels {tmp_path}/labels",
            "filter-toxic",
            "redact-personal-data",
        ),
        *(
            "drop-copies",
            "drop-near-copies",
            "cut-passages",
            f"mix --weights {tmp_path}/weights.csv --share 2",
        ),
        *("shard --shards 2", "pack"),
    ]
    for step, command in enumerate(commands):
        main([*command.split(), f"{tmp_path}/{step}", f"{tmp_path}/{step + 1}"])

    tokenizer = Tokenizer.from_str(read_tokenizer_definition(queries.TOKENIZER))
    decoded_texts = []
    for sequence in pq.read_table(tmp_path / str(len(commands))).to_pylist():
        pieces = np.split(
            np.frombuffer(sequence["ids"], "<u4"), sequence["offsets"][1:]
        )
        decoded_texts += [tokenizer.decode(piece[:-1].tolist()) for piece in pieces]
    assert sorted(decoded_texts) == sorted(
        [text(0), f"{text(1)} ", f"{text(2)} [EMAIL]"] * 2
    )
