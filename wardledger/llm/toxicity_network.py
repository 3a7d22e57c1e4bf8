"""Toxicity network inputs and inference: overlapping word windows with character n-gram features."""

import string
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardledger.llm.arrays import (
    Words,
    as_numpy,
    lengths_to_offsets,
    spread,
    text_slices,
    utf8_bytes,
)
from wardledger.llm.gru import ForwardPass, Weights

WINDOW_WORDS = 32
WINDOW_STRIDE = 24
INFERENCE_BATCH_WINDOWS = 512
# Maximum length of the hashed byte n-grams. One n-gram starts at each byte of a word.
NGRAM_BYTES = 5
NGRAM_HASH_BITS = 15
# Prefix lengths used as stems, so that rare inflections share features with related words.
STEM_CHARS = (4, 6)
# Number of top peak logits that contribute to a text's score.
PEAKS = 3
# Lower bound for peak logits, also used to pad missing peaks.
NON_TOXIC_LOGIT = -8.0
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def split_words(texts: pa.Array) -> Words:
    """Lowercase the texts and tokenise them on whitespace and punctuation."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    cleaned = data.tobytes().translate(PUNCTUATION_TO_SPACE)
    words = Words.split(
        pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(cleaned)
        )
    )
    return Words(
        pc.utf8_trim(words.spellings, "¡¿«»‘’‚“”„…–—"), words.codes, words.counts
    )


def word_forms(tokens: pa.Array) -> list[pa.Array]:
    """Return the tokens, followed by one array of stems per length in `STEM_CHARS`.

    Stems end in a hyphen, which never occurs in a token. Tokens shorter than the stem length map to "-".
    """
    forms = [tokens]
    lengths = as_numpy(pc.utf8_length(tokens))
    for stem_length in STEM_CHARS:
        stems = pc.utf8_replace_slice(tokens, stem_length, sys.maxsize, "-")
        forms.append(pc.if_else(lengths >= stem_length, stems, "-"))
    return forms


def character_ngrams(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened byte n-gram hashes and the number of n-grams per token.

    Each token is prefixed with a space as a start-of-word marker.
    """
    data, offsets = utf8_bytes(
        pc.binary_replace_slice(tokens.cast(pa.large_binary()), 0, 0, b" ")
    )
    counts = np.diff(offsets)
    packed_bytes = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    width = np.minimum(
        np.repeat(offsets[1:], counts) - np.arange(len(data)), NGRAM_BYTES
    ).astype(np.uint64)
    ngrams = packed_bytes & (np.uint64(1) << 8 * width) - 1
    return (ngrams * 0x9E3779B97F4A7C15 >> 64 - NGRAM_HASH_BITS).astype(
        np.int64
    ), counts


@dataclass(frozen=True)
class Windows:
    """Sliding windows over tokenised texts, stored as text index, start offset and length in words."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def over(cls, words: Words) -> "Windows":
        """Create a window every `WINDOW_STRIDE` words, aligning the last one with the end of the text.

        Empty texts produce no windows.
        """
        last_start = np.maximum(words.counts - WINDOW_WORDS, 0)
        text_ids, positions = spread(
            -(-last_start // WINDOW_STRIDE) + (words.counts > 0)
        )
        starts = lengths_to_offsets(words.counts)[text_ids] + np.minimum(
            positions * WINDOW_STRIDE, last_start[text_ids]
        )
        return cls(text_ids, starts, np.minimum(words.counts, WINDOW_WORDS)[text_ids])

    def read(
        self, words: Words, batch: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's token codes and a mask that is False for padding, both shaped (step, window)."""
        steps = np.arange(WINDOW_WORDS)[:, None]
        lengths = self.lengths[batch]
        return (
            words.codes[self.starts[batch] + np.minimum(steps, lengths - 1)],
            steps < lengths,
        )


@dataclass(frozen=True)
class ToxicityNetwork:
    """Recurrent network weights, including character n-gram, word and stem embeddings.

    Word embedding 0 is shared by all out-of-vocabulary words and stems.
    """

    vocabulary: pa.Array
    weights: Weights

    def word_rows(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's row index in the word embedding matrix."""
        return as_numpy(pc.index_in(tokens, self.vocabulary).fill_null(-1)) + 1

    def form_rows(self, tokens: pa.Array) -> np.ndarray:
        """Return the embedding row indices of all `word_forms`, shaped (form, token)."""
        return np.stack([self.word_rows(form) for form in word_forms(tokens)])

    def embed(self, tokens: pa.Array) -> np.ndarray:
        """Concatenate each token's summed word and stem embeddings with its mean n-gram embedding."""
        ngram_means = np.empty(
            (len(tokens), self.weights["grams"].shape[1]), np.float32
        )
        for chunk in text_slices(tokens, 1 << 16):
            ngrams, counts = character_ngrams(tokens[chunk])
            sums = np.add.reduceat(
                self.weights["grams"].take(ngrams, axis=0),
                lengths_to_offsets(counts)[:-1],
            )
            ngram_means[chunk] = sums / counts[:, None]
        return np.hstack(
            [
                self.weights["words"].take(self.form_rows(tokens), axis=0).sum(axis=0),
                ngram_means,
            ]
        )

    def window_logits(self, words: Words, windows: Windows) -> np.ndarray:
        """Compute the toxicity logit of each window."""
        embeddings = self.embed(words.spellings)
        logits = np.empty(len(windows.starts))
        for start in range(0, len(logits), INFERENCE_BATCH_WINDOWS):
            batch = slice(start, start + INFERENCE_BATCH_WINDOWS)
            codes, mask = windows.read(words, batch)
            inputs = embeddings.take(codes, axis=0)
            inputs[~mask] = 0
            logits[batch] = ForwardPass(self.weights, inputs, mask).logits
        return logits


def pool_window_logits(
    logits: np.ndarray, windows: Windows, num_texts: int
) -> np.ndarray:
    """Pool window logits into per-text features: the top `PEAKS` peak logits and log1p of the window count.

    A peak is a local maximum among adjacent windows, which avoids double-counting words in an overlap.
    Softplus is applied to all peaks but the highest.
    """
    text_ids = windows.owners
    is_peak = np.ones(len(logits), bool)
    is_peak[1:] &= (text_ids[1:] != text_ids[:-1]) | (logits[1:] > logits[:-1])
    is_peak[:-1] &= (text_ids[1:] != text_ids[:-1]) | (logits[:-1] >= logits[1:])
    peaks = np.flatnonzero(is_peak)
    peaks = peaks[np.lexsort((-logits[peaks], text_ids[peaks]))]
    peak_text_ids, rank = spread(np.bincount(text_ids[peaks], minlength=num_texts))
    top_logits = np.full((num_texts, PEAKS), NON_TOXIC_LOGIT)
    top_logits[peak_text_ids[rank < PEAKS], rank[rank < PEAKS]] = logits[
        peaks[rank < PEAKS]
    ].clip(NON_TOXIC_LOGIT)
    return np.column_stack(
        [
            top_logits[:, 0],
            np.logaddexp(0, top_logits[:, 1:]),
            np.log1p(np.bincount(text_ids, minlength=num_texts)),
        ]
    )
