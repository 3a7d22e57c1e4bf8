"""Training the toxicity network from labels of whole texts.

A toxic text may be so for three words among thousands, and its label does not say which. Every window
of a clean text is clean, though, and a toxic text has at least one toxic window. So each epoch learns
from the currently most suspicious window of every text, and from a fresh draw of clean windows. Word
statistics give the network its first suspicions.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardledger.llm.arrays import Words, as_numpy, changes
from wardledger.llm.gru import Adam, ForwardPass, Weights, init_weights
from wardledger.llm.logistic import sigmoid
from wardledger.llm.toxicity_network import (
    NGRAM_HASH_BITS,
    ToxicityNetwork,
    Windows,
    character_ngrams,
    word_forms,
)

WORD_EMBEDDING_DIM = 8
NGRAM_EMBEDDING_DIM = 8
HIDDEN_UNITS = 12
# The vocabulary has this many of the most frequent words, and as many of those that tell most.
VOCABULARY_HALF = 2048
# A stem is shared by many words, so it gets an embedding only on this much evidence.
MIN_STEM_EVIDENCE = 0.5
BATCH_WINDOWS = 128
MIN_STEPS_PER_EPOCH = 25
LEARNING_RATE = 0.01
# Character grams are many and shared by unrelated words, so they learn slowly or they would memorise.
GRAM_LEARNING_RATE = 0.005


def train_network(
    words: Words, labels: np.ndarray, epochs: int, seed: int
) -> ToxicityNetwork:
    """A network fitted to the ``words`` of some texts and to the texts' ``labels``."""
    random = np.random.default_rng(seed)
    network = _initialise_network(words, labels, random)
    windows = Windows.over(words)
    optimiser = Adam(network.weights)
    targets = labels[windows.owners].astype(np.float32)
    for epoch in range(epochs if len(targets) else 0):
        by_suspicion = np.lexsort(
            (-network.window_logits(words, windows), windows.owners)
        )
        suspects = by_suspicion[changes(windows.owners)]
        suspects = np.tile(
            suspects,
            math.ceil(MIN_STEPS_PER_EPOCH * BATCH_WINDOWS / (2 * len(suspects))),
        )
        clean = random.permutation(np.flatnonzero(targets == 0))[: len(suspects)]
        lessons = random.permutation(np.concatenate([suspects, clean]))
        rates = {
            **dict.fromkeys(network.weights, LEARNING_RATE),
            "grams": GRAM_LEARNING_RATE,
        }
        rates = {name: rate * (1 - epoch / epochs) for name, rate in rates.items()}
        for batch in np.array_split(lessons, math.ceil(len(lessons) / BATCH_WINDOWS)):
            optimiser.step(
                loss_gradients(network, words, windows, batch, targets[batch]), rates
            )
    return network


def loss_gradients(
    network: ToxicityNetwork,
    words: Words,
    windows: Windows,
    batch: np.ndarray,
    targets: np.ndarray,
) -> Weights:
    """The gradients of the mean log loss of some windows by all weights, the embeddings included."""
    codes, present = windows.read(words, batch)
    used, places = np.unique(codes, return_inverse=True)
    spellings = words.spellings.take(used)
    run = ForwardPass(
        network.weights,
        network.embed(spellings)[places] * present[:, :, None],
        present,
        for_training=True,
    )
    gradients, by_inputs = run.gradients((sigmoid(run.logits) - targets) / len(batch))

    by_spelling = _sum_rows(by_inputs[present], places[present], len(used))
    grams, counts = character_ngrams(spellings)
    by_gram = np.repeat(
        by_spelling[:, WORD_EMBEDDING_DIM:] / counts[:, None], counts, axis=0
    )
    rows = network.form_rows(spellings)
    by_form = np.tile(by_spelling[:, :WORD_EMBEDDING_DIM], (len(rows), 1))
    gradients["words"] = _sum_rows(by_form, rows.ravel(), len(network.vocabulary) + 1)
    gradients["grams"] = _sum_rows(by_gram, grams, 1 << NGRAM_HASH_BITS)
    return gradients


def _sum_rows(rows: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(places, column, size) for column in rows.T]
    ).astype(np.float32)


def _initialise_network(
    words: Words, labels: np.ndarray, random: np.random.Generator
) -> ToxicityNetwork:
    """Random weights, except for one path that carries each word's evidence from input to output."""
    entries, evidence = _build_vocabulary(words, labels)
    weights = init_weights(
        WORD_EMBEDDING_DIM + NGRAM_EMBEDDING_DIM, HIDDEN_UNITS, random
    )
    network = ToxicityNetwork(pc.unique(entries), weights)
    weights["grams"] = np.zeros((1 << NGRAM_HASH_BITS, NGRAM_EMBEDDING_DIM), np.float32)
    weights["words"] = np.zeros(
        (len(network.vocabulary) + 1, WORD_EMBEDDING_DIM), np.float32
    )
    np.maximum.at(weights["words"][:, 0], network.word_rows(entries), evidence)
    weights["input"][:, [0, 2 * HIDDEN_UNITS], 0] = 2
    weights["attention"][::HIDDEN_UNITS] = weights["output"][::HIDDEN_UNITS] = 4
    weights["output_bias"][:] = -4
    return network


def _build_vocabulary(words: Words, labels: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words and stems that get embeddings of their own, and the `_evidence` of each."""
    uses = np.sort(words.owners() << 32 | words.codes)
    uses = uses[changes(uses)]
    texts = np.bincount(uses & 0xFFFFFFFF, minlength=len(words.spellings))
    toxic = np.bincount(uses & 0xFFFFFFFF, labels[uses >> 32], len(texts))
    evidence = _toxicity_evidence(toxic, texts)
    chosen = np.union1d(_top_indices(texts), _top_indices(evidence))
    chosen = chosen[texts[chosen] > 1]
    entries = [words.spellings.take(chosen)]
    strengths = [evidence[chosen]]

    for stems in map(pc.dictionary_encode, word_forms(words.spellings)[1:]):
        stem_of_word = as_numpy(stems.indices)
        evidence = _toxicity_evidence(
            np.bincount(stem_of_word, toxic),
            np.bincount(stem_of_word, texts).astype(int),
        )
        chosen = _top_indices(evidence)
        chosen = chosen[evidence[chosen] >= MIN_STEM_EVIDENCE]
        entries.append(stems.dictionary.take(chosen))
        strengths.append(evidence[chosen])
    return pa.concat_arrays(entries), np.concatenate(strengths)


def _top_indices(values: np.ndarray) -> np.ndarray:
    return np.argsort(-values, kind="stable")[:VOCABULARY_HALF]


def _toxicity_evidence(toxic: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """From 0 to 1, how surely each word marks toxic texts, from its ``texts`` and the ``toxic`` ones.

    A marker is taken to be in toxic texts nine times in ten, and any other word as often as the average
    one. The more words are equally frequent, the more of them look like markers by chance.
    """
    usual = min((toxic.sum() + 1) / (texts.sum() + 2), 0.8)
    log_ratio = toxic * math.log(0.9 / usual) + (texts - toxic) * math.log(
        0.1 / (1 - usual)
    )
    return sigmoid(log_ratio - np.log(np.bincount(texts)[texts] / 10 + 10))
