"""Distributed training of the attention model on a full corpus, and document scoring.

Texts are tokenized into subword ids once. Training uses local SGD: in each step, every task starts
from the same weights and trains on its own partition, then Spark averages the results. Only the
weights and one count per subword are collected to the driver.
"""

import copy
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.attention import Adam, AttentionModel, ModelConfig
from tillflow.llm.batches import (
    Columns,
    map_batches,
    to_list_array,
    pack,
    split_batches,
    unpack,
)
from tillflow.llm.documents import ROW_KEY, select_keyed_texts
from tillflow.llm.subwords import get_encoder
from tillflow.operators.layout import materialize

_ID_COLUMNS = ["doc_id", *ROW_KEY]
_ENCODED_SCHEMA = "doc_id long, key_id long, key_hash long, ids binary"
_SCORE_SCHEMA = "doc_id long, key_id long, key_hash long, n_subwords long, score double"
_WEIGHTS_SCHEMA = "chunk int, weights array<double>, tokens double"
_READ_BATCH_BYTES = 4 * 2**20
_WEIGHTS_PER_CHUNK = 256


@dataclass(frozen=True)
class EncodedCorpus:
    """Documents encoded as subword ids in ``[0, vocabulary_size)``."""

    rows: DataFrame
    vocabulary_size: int

    @classmethod
    def encode(
        cls, docs: DataFrame, tokenizer_path: str, output_dir: str | None = None
    ) -> "EncodedCorpus":
        """Tokenize each full ``text`` and materialize the ids. Null text is treated as empty."""
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        encoded = map_batches(
            select_keyed_texts(docs),
            partial(_encode_batches, definition),
            _ENCODED_SCHEMA,
        )
        return cls(materialize(encoded, output_dir), get_encoder(definition).size)

    def where(self, condition: Column) -> "EncodedCorpus":
        """Filter the corpus by a condition on ``doc_id``."""
        return EncodedCorpus(self.rows.where(condition), self.vocabulary_size)

    def train(
        self,
        config: ModelConfig = ModelConfig(),
        epochs: int = 1,
        steps_per_epoch: int = 3,
        rate: float = 0.02,
    ) -> AttentionModel:
        """Train on all tokens, averaging weights across tasks ``steps_per_epoch`` times per epoch.

        Duplicate rows count once per occurrence. An empty corpus gives a uniform distribution over
        subwords. The weights vary slightly with how the rows are partitioned.
        """
        model = AttentionModel(self._subword_counts(), config)
        for step in range(epochs * steps_per_epoch):
            step_rows = self.rows.where(
                F.pmod(F.xxhash64(*ROW_KEY), steps_per_epoch) == step % steps_per_epoch
            )
            train_fn = partial(
                _train_partition, model, rate * (1 - step / (epochs * steps_per_epoch))
            )
            weighted_mean = Summarizer.mean(array_to_vector("weights"), F.col("tokens"))
            local_weights = map_batches(
                step_rows.select("ids"), train_fn, _WEIGHTS_SCHEMA
            )
            if chunks := dict(
                local_weights.groupBy("chunk").agg(weighted_mean).collect()
            ):
                model.weights[:] = np.concatenate(
                    [chunks[i].toArray() for i in sorted(chunks)]
                )
        return model

    def score(self, model: AttentionModel) -> DataFrame:
        """Return ``doc_id``, the row key, ``n_subwords`` and ``score`` for each row.

        The score is the log10 probability of all subwords plus the end-of-sequence (EOS) token, so
        an empty text is scored on the EOS token alone.
        """
        return map_batches(self.rows, partial(_score_batches, model), _SCORE_SCHEMA)

    def _subword_counts(self) -> np.ndarray:
        count_fn = partial(_count_tokens, self.vocabulary_size)
        partial_counts = map_batches(
            self.rows.select("ids"), count_fn, "id int, n long"
        )
        ids, totals = partial_counts.groupBy("id").agg(F.sum("n")).toArrow().columns
        counts = np.zeros(self.vocabulary_size + 1, np.int64)
        counts[ids.to_numpy()] = totals.to_numpy()
        return counts


def _token_id_dtype(vocabulary_size: int) -> np.dtype:
    return np.min_scalar_type(vocabulary_size)


def _encode_batches(
    definition: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in split_batches(batches, "text", _READ_BATCH_BYTES):
        encoder = get_encoder(definition)
        ids, offsets = encoder.encode(batch["text"])
        yield *batch.select(_ID_COLUMNS).columns, pack(
            ids.astype(_token_id_dtype(encoder.size)), offsets
        )


def _count_tokens(
    vocabulary_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(vocabulary_size + 1, np.int64)
    for batch in split_batches(batches, "ids", _READ_BATCH_BYTES):
        ids, _ = unpack(batch["ids"], _token_id_dtype(vocabulary_size))
        counts += np.bincount(ids, minlength=len(counts))
        counts[vocabulary_size] += len(batch)
    yield np.flatnonzero(counts), counts[counts > 0]


def _train_partition(
    model: AttentionModel, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    model, n_tokens = copy.deepcopy(model), 0
    optimizer = Adam(model.weights, rate)
    for batch in split_batches(batches, "ids", _READ_BATCH_BYTES):
        ids, offsets = unpack(batch["ids"], _token_id_dtype(model.end))
        n_tokens += len(ids) + len(batch)
        for windows in model.windows(ids, offsets, mixed=True):
            optimizer.step(model.gradient(windows))
    if n_tokens:
        n_weights = len(model.weights)
        chunks = to_list_array(
            model.weights, [*range(0, n_weights, _WEIGHTS_PER_CHUNK), n_weights]
        )
        yield np.arange(len(chunks)), chunks, np.full(len(chunks), float(n_tokens))


def _score_batches(
    model: AttentionModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in split_batches(batches, "ids", _READ_BATCH_BYTES):
        ids, offsets = unpack(batch["ids"], _token_id_dtype(model.end))
        scores = model.log10_probabilities(ids, offsets)
        yield *batch.select(_ID_COLUMNS).columns, np.diff(offsets), scores
