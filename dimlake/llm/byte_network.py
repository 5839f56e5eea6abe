"""A small byte-level convolutional text classifier in NumPy.

Each text is split into overlapping chunks that cover it fully. Each chunk passes through a byte
embedding, a 1D convolution, max pooling and a hidden layer. The chunk features are then averaged,
weighted by length, and a sigmoid output produces one probability per text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_SIZE = 256
STRIDE = 224
WIDTH = 5

# An extra symbol outside the byte range pads the last chunk.
_PADDING_ID = 256
_VOCAB_SIZE = 257
_CHUNKS_PER_BATCH = 16


@dataclass(frozen=True)
class Chunks:
    """Text chunks, each with its ``symbols``, source ``text`` index and weight (``share``)."""

    symbols: np.ndarray
    text: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Chunks":
        lengths = np.array([len(text) for text in texts])
        counts = 1 + -(-np.maximum(lengths - CHUNK_SIZE, 0) // STRIDE)
        padded_lengths = (counts - 1) * STRIDE + CHUNK_SIZE
        starts = np.cumsum(padded_lengths) - padded_lengths
        padded = np.full(padded_lengths.sum(), _PADDING_ID, np.int16)
        for start, text in zip(starts, texts):
            padded[start : start + len(text)] = np.frombuffer(text, np.uint8)

        text_ids = np.repeat(np.arange(len(texts)), counts)
        offsets = (
            np.arange(len(text_ids)) - (np.cumsum(counts) - counts)[text_ids]
        ) * STRIDE
        chunk_lengths = np.clip(lengths[text_ids] - offsets, 1, CHUNK_SIZE)
        symbols = sliding_window_view(padded, CHUNK_SIZE)[starts[text_ids] + offsets]
        return cls(
            symbols,
            text_ids,
            chunk_lengths / np.bincount(text_ids, chunk_lengths)[text_ids],
        )

    def draw(
        self, text_ids: np.ndarray, max_chunks: int, rng: np.random.Generator
    ) -> "Chunks":
        """Sample up to ``max_chunks`` chunks per given text, uniformly without replacement."""
        starts, ends = (
            np.searchsorted(self.text, text_ids, side) for side in ("left", "right")
        )
        counts = ends - starts
        samples = [
            np.arange(n) if n <= max_chunks else rng.choice(n, max_chunks, False)
            for n in counts
        ]
        local_ids = np.repeat(np.arange(len(text_ids)), np.minimum(counts, max_chunks))
        rows = starts[local_ids] + np.concatenate(samples)
        weights = self.share[rows]
        return Chunks(
            self.symbols[rows],
            local_ids,
            weights / np.bincount(local_ids, weights)[local_ids],
        )

    def mean_by_text(self, features: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(np.diff(self.text, prepend=-1))
        return np.add.reduceat(features * self.share[:, None], starts)


@dataclass
class ByteNetwork:
    """The network's few thousand weights. The same structure also holds their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, seed: int, n_filters: int = 32, embedding_dim: int = 16
    ) -> "ByteNetwork":
        """Initialize a network with random filters that predicts 0.5 for every text."""
        normal = np.random.default_rng(seed).normal
        return cls(
            embedding=normal(0, 0.3, (_VOCAB_SIZE, embedding_dim)),
            filters=normal(
                0, (WIDTH * embedding_dim) ** -0.5, (WIDTH, embedding_dim, n_filters)
            ),
            hidden=normal(0, n_filters**-0.5, (n_filters, n_filters)),
            hidden_bias=np.zeros(n_filters),
            output=np.zeros(n_filters),
            output_bias=np.zeros(1),
        )

    def predict(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks = Chunks.of(texts)
        pooled = np.concatenate(
            [block.max(axis=0) for block in self._responses(chunks)]
        )
        return self._probability(chunks.mean_by_text(self._hidden(pooled)))

    def gradient(self, chunks: Chunks, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean log loss over the texts in ``chunks``."""
        maxima = [
            (block.max(axis=0), block.argmax(axis=0))
            for block in self._responses(chunks)
        ]
        pooled, max_indices = map(np.concatenate, zip(*maxima))
        hidden = self._hidden(pooled)
        features = chunks.mean_by_text(hidden)

        d_logit = (self._probability(features) - labels) / len(labels)
        d_hidden = np.outer(d_logit[chunks.text] * chunks.share, self.output) * (
            1 - hidden**2
        )
        d_pooled = d_hidden @ self.hidden.T
        # Max pooling propagates the gradient only to each filter's argmax window.
        n_filters = pooled.shape[1]
        d_tables = np.zeros((WIDTH, _VOCAB_SIZE, n_filters))
        for tap in range(WIDTH):
            symbols = np.take_along_axis(chunks.symbols, max_indices + tap, axis=1)
            np.add.at(d_tables[tap], (symbols, np.arange(n_filters)), d_pooled)
        return ByteNetwork(
            embedding=np.einsum("tsf,tef->se", d_tables, self.filters),
            filters=self.embedding.T @ d_tables,
            hidden=pooled.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=features.T @ d_logit,
            output_bias=d_logit.sum(keepdims=True),
        )

    def _responses(self, chunks: Chunks) -> Iterator[np.ndarray]:
        """Yield convolution outputs in cache-sized blocks of shape (position, chunk, filter).

        Fusing the embedding and filters into one table per tap reduces convolution to lookups.
        """
        tables = (self.embedding @ self.filters).astype(np.float32)
        n_positions = CHUNK_SIZE - WIDTH + 1
        for start in range(0, len(chunks.symbols), _CHUNKS_PER_BATCH):
            symbols = chunks.symbols[start : start + _CHUNKS_PER_BATCH].T.astype(
                np.intp, order="C"
            )
            block = tables[0].take(symbols[:n_positions], axis=0)
            for tap in range(1, WIDTH):
                block += tables[tap].take(symbols[tap : tap + n_positions], axis=0)
            yield block

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def _probability(self, features: np.ndarray) -> np.ndarray:
        return (1 + np.tanh((features @ self.output + self.output_bias) / 2)) / 2


def train(
    texts: Sequence[bytes],
    labels: Sequence[int],
    steps: int,
    seed: int = 0,
    max_chunks_per_text: int = 64,
    batch_size: int = 16,
    learning_rate: float = 0.01,
) -> ByteNetwork:
    """Train a network with Adam (Kingma and Ba, 2015) and linear learning rate decay.

    Each step samples ``batch_size`` texts and up to ``max_chunks_per_text`` chunks from each.
    The sample mean approximates the full-text mean, which bounds step cost for any text length.
    """
    network = ByteNetwork.untrained(seed)
    rng = np.random.default_rng(seed)
    if not texts:
        return network
    chunks = Chunks.of(texts)
    labels = np.asarray(labels, float)
    weights = vars(network)
    moment1, moment2 = (
        {name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.choice(len(texts), min(batch_size, len(texts)), replace=False)
        gradient = network.gradient(
            chunks.draw(batch, max_chunks_per_text, rng), labels[batch]
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, grad in vars(gradient).items():
            moment1[name] += 0.1 * (grad - moment1[name])
            moment2[name] += 0.01 * (grad**2 - moment2[name])
            weights[name] -= step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
    return network
