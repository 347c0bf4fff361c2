"""Score documents with a hierarchical Pitman-Yor bigram model fitted on all training documents (Teh, 2006).

In Chinese restaurant process terms, each context word has its own restaurant. Each of its tables is a customer
in one shared parent restaurant, whose base distribution is uniform over the vocabulary plus one unknown word.
Gibbs sweeps sample the seating arrangements (see `seating`), and a token's probability is its predictive
probability averaged over the samples. Within a sweep, all context restaurants use the parent state from the
previous sweep.

Counts are not pruned, and the model is never collected onto one node. Words and bigrams are sharded by their
64-bit hashes and exchanged by shuffling `packets`:

    text blocks --counts--> shards <--Gibbs sweeps--> shards --statistics--> text blocks

To avoid hot keys, each block sends each distinct word and bigram once, and a context's bigrams span several shards.

Tokenization lowercases A to Z, splits on ASCII whitespace (space and U+0009 to U+000D), and appends an end token.
Null or empty text yields only the end token, and long text is never truncated. Every row is counted and scored,
including duplicates and rows with null ids. A null `held_out` is treated as true. With no training rows, every
token is the unknown word and has probability 1. Empty input yields an empty result. Other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from blotter.llm import packets
from blotter.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, split_batches
from blotter.llm.frames import (
    Batches,
    map_batches,
    named,
    get_shuffle_partitions,
    text_or_empty,
    union_all,
)
from blotter.llm.packets import (
    Inbox,
    Packet,
    sum_amounts_by_topic,
    partition_by_target,
    filter_by_topics,
    map_inboxes,
    materialize_packets,
)
from blotter.llm.seating import sample_table_counts, sample_gamma, splitmix64
from blotter.sources.storage import discard

BLOCK_BYTES = 12 * 2**20
SHARD_TOKENS = 3_000_000

_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
# Serves as both the end token and the context of a text's first word. It cannot collide with a real word.
_BOUNDARY_TOKEN = b" "
# Pseudocount for the add-k unigram baseline.
_BASE_SMOOTHING = 0.1


@dataclass(frozen=True)
class PitmanYorConfig:
    """Discount and strength parameters for the context and parent restaurants, plus Gibbs sampler settings."""

    discount: float = 0.85
    strength: float = 20.0
    parent_discount: float = 0.75
    parent_strength: float = 100.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("Discounts must lie strictly between 0 and 1.")
        if (
            min(self.strength, self.parent_strength, self.samples) < 1
            or self.burn_in < 0
        ):
            raise ValueError(
                "Strengths and the number of samples must be 1 or more, and the burn-in 0 or more."
            )


@dataclass(frozen=True)
class ParentStats:
    """Aggregate counts for the parent restaurant after a Gibbs sweep."""

    model: PitmanYorConfig
    n_words: int
    n_customers: int
    n_tables: int

    def probability(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        discount = self.model.parent_discount
        strength = self.model.parent_strength
        new_table_mass = (strength + discount * self.n_tables) / (self.n_words + 1)
        return (customers - discount * tables + new_table_mass) / (
            strength + self.n_customers
        )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    config: PitmanYorConfig = PitmanYorConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Fit the model on the rows that aren't `held_out`, then score all rows.

    Returns one row per document: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens` (size of the training corpus), the log10 probability under an add-0.1 unigram baseline
    (`base_score`) and under the model (`score`), and the model's `perplexity`.
    """
    is_held_out = F.coalesce(held_out, F.lit(True)).alias("held_out")
    texts = docs.select(
        named(id_col).cast("long").alias("doc_id"),
        is_held_out,
        text_or_empty(text_col).alias("text"),
    )
    blocks = materialize_packets(
        map_batches(
            texts,
            lambda batches: packets.packets_to_batches(_encode_blocks(batches)),
            packets.PACKET_SCHEMA,
        ),
        "blocks",
    )
    n_shards = max(
        get_shuffle_partitions(docs.sparkSession),
        sum_amounts_by_topic(blocks, "block")[0] // SHARD_TOKENS,
    )

    def run_stage(
        inputs: list[DataFrame], handler, stage_name: str, **write_options
    ) -> DataFrame:
        return materialize_packets(
            map_inboxes(partition_by_target(union_all(inputs), n_shards), handler),
            stage_name,
            **write_options,
        )

    counts = run_stage(
        [map_inboxes(blocks, partial(_send_block_counts, n_shards))],
        _aggregate_shard_counts,
        "counts",
        partitionBy="topic",
    )
    n_words, n_train_tokens = sum_amounts_by_topic(
        counts, "vocabulary", "word_questions"
    )

    parent = ParentStats(config, n_words, n_train_tokens, n_words)
    parent_updates = []
    parent_history = []
    sweep_outputs = []
    for sweep in range(config.burn_in + config.samples + 1):
        bigram_sample = run_stage(
            [filter_by_topics(counts, "repeated"), *parent_updates],
            partial(_sample_bigram_tables, parent, sweep, n_shards),
            "seated",
        )
        inputs = [
            filter_by_topics(counts, "vocabulary"),
            filter_by_topics(bigram_sample, "joiners"),
        ]
        parent_sample = run_stage(
            inputs, partial(_sample_parent_tables, parent, sweep), "pooled"
        )
        parent = ParentStats(
            config,
            n_words,
            *sum_amounts_by_topic(parent_sample, "parent_customers", "parent_tables"),
        )
        parent_updates = [filter_by_topics(parent_sample, "offers")]
        parent_history.append(parent)
        sweep_outputs += [bigram_sample, parent_sample]

    samples = filter_by_topics(
        union_all(sweep_outputs[-2 * config.samples :]), "tables", "seating"
    )
    block_stats = run_stage([counts, samples], _send_stats_to_blocks, "answers")
    discard(counts, *sweep_outputs)

    def score_partition(batches: Batches):
        return (
            _score_block(
                parent_history[-config.samples :], n_train_tokens, n_shards, inbox
            )
            for inbox in packets.iter_inboxes(batches)
        )

    scores = map_batches(
        partition_by_target(blocks.unionByName(block_stats), n_shards),
        score_partition,
        _SCORE_SCHEMA,
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _encode_blocks(batches: Batches) -> Iterator[Packet]:
    """Encode texts as indices into a block-local vocabulary of sorted word hashes."""
    for batch_index, batch in enumerate(split_batches(batches, BLOCK_BYTES)):
        tokenized = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
        encoded = tokenized.flatten().dictionary_encode()
        words = [*encoded.dictionary.cast(pa.binary()).to_pylist(), _BOUNDARY_TOKEN]
        codes = np.insert(
            encoded.indices.to_numpy(), tokenized.offsets.to_numpy()[1:], len(words) - 1
        )
        # Drop the empty tokens produced by leading or trailing whitespace.
        codes = codes[codes != pc.index(encoded.dictionary, "").as_py()]
        lengths = np.diff(np.flatnonzero(codes == len(words) - 1), prepend=-1)
        hashes, hash_indices = np.unique(
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64), return_inverse=True
        )
        doc_ids = batch["doc_id"].fill_null(0).to_numpy().view(np.uint64)
        flags = [
            values.to_numpy(zero_copy_only=False)
            for values in (batch["held_out"], batch["doc_id"].is_null())
        ]
        block_id = batch_index << 32 | TaskContext.get().partitionId()
        yield packets.pack(
            block_id,
            block_id,
            "block",
            hash_indices[codes],
            hashes,
            lengths,
            *flags,
            doc_ids,
        )


def _assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return ((hashes >> 32) * n_shards >> 32).astype(np.min_scalar_type(n_shards))


def _hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return splitmix64(contexts * GOLDEN_RATIO_64 + words)


def _extract_bigrams(
    tokens: np.ndarray, hashes: np.ndarray, n_shards: int
) -> tuple[np.ndarray, ...]:
    """Return the contexts, words and shards of a block's distinct bigrams, sorted by shard, and each token's bigram index."""
    bigram_indices, unique_bigrams = pd.factorize(np.roll(tokens, 1) << 32 | tokens)
    contexts = (unique_bigrams >> 32).astype(np.int32)
    words = unique_bigrams.astype(np.int32)
    # Prefix the shard key with three bits of each word's hash, so a shard sees fewer words and its packets compress better.
    shard_prefix = hashes[contexts] >> 61 << 61 | hashes[words] >> 61 << 58
    shards = _assign_shards(
        shard_prefix | _hash_bigrams(hashes[contexts], hashes[words]) >> 6, n_shards
    )
    order = np.argsort(unique_bigrams)
    order = order[np.argsort(shards[order], kind="stable")]
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    return contexts[order], words[order], shards[order], rank[bigram_indices]


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _send_block_counts(n_shards: int, inbox: Inbox) -> Iterator[Packet]:
    """Send a block's words and bigrams to their shards, along with their counts in the block's training rows."""
    tokens, hashes, lengths, held_out, *_ = inbox.read("block")
    train_mask = np.repeat(~held_out, lengths)
    word_counts = np.bincount(tokens[train_mask], minlength=len(hashes))
    yield from inbox.scatter(
        "words", _assign_shards(hashes, n_shards), hashes, word_counts
    )
    contexts, words, shards, bigram_indices = _extract_bigrams(tokens, hashes, n_shards)
    bigram_counts = np.bincount(bigram_indices[train_mask], minlength=len(shards))
    yield from inbox.scatter(
        "pairs", shards, hashes[contexts], hashes[words], bigram_counts
    )


def _aggregate_shard_counts(inbox: Inbox) -> Iterator[Packet]:
    """Sum a shard's word and bigram counts, and record which entries each block requested."""
    block_ids, sizes, columns = inbox.read_with_senders("words")
    if columns:
        request_indices, vocabulary = pd.factorize(columns[0], sort=True)
        counts = _sum_by_index(request_indices, columns[1], len(vocabulary))
        yield inbox.keep("vocabulary", vocabulary, counts)._replace(
            amount=np.count_nonzero(counts)
        )
        yield inbox.keep("word_questions", block_ids, sizes, request_indices)._replace(
            amount=counts.sum()
        )

    block_ids, sizes, columns = inbox.read_with_senders("pairs")
    if columns:
        contexts, words, block_counts = columns
        request_indices, unique_bigrams = pd.factorize(_hash_bigrams(contexts, words))
        counts = _sum_by_index(request_indices, block_counts, len(unique_bigrams))
        representative_rows = np.empty(len(unique_bigrams), np.int64)
        representative_rows[request_indices] = np.arange(len(request_indices))
        # A bigram seen once always has one table, so counts of 0 and 1 need no sampling and map to reserved entries 0 and 1.
        repeated_indices = np.flatnonzero(counts > 1)
        entry_indices = counts.copy()
        entry_indices[repeated_indices] = 2 + np.arange(len(repeated_indices))
        yield inbox.keep(
            "pair_questions", block_ids, sizes, entry_indices[request_indices]
        )
        hash_indices, hashes = pd.factorize(
            np.append(
                contexts[representative_rows[repeated_indices]],
                words[representative_rows[repeated_indices]],
            ),
            sort=True,
        )
        yield inbox.keep(
            "repeated", counts[repeated_indices], *np.split(hash_indices, 2), hashes
        )


def _sample_bigram_tables(
    parent: ParentStats, sweep: int, n_shards: int, inbox: Inbox
) -> Iterator[Packet]:
    """Sample table counts for a shard's bigrams, and send each word's shard the number of customers that joined existing tables."""
    config = parent.model
    customers, contexts, words, hashes = inbox.read("repeated")
    if parent_updates := inbox.read("offers"):
        context_weights, parent_customers, parent_tables = parent_updates
        new_table_weights = (
            config.discount
            * context_weights[contexts]
            * parent.probability(parent_customers, parent_tables)[words]
        )
        keys = _hash_bigrams(hashes[contexts], hashes[words])
        tables = sample_table_counts(
            customers,
            new_table_weights,
            config.discount,
            keys,
            f"{config.seed} {sweep} pairs",
        )
    else:
        # Initialize the chain with the power law that table counts follow under the prior.
        tables = np.ceil(customers**config.discount).astype(np.int64)
    yield inbox.keep("tables", tables, source=sweep)
    table_reuse_counts = [
        _sum_by_index(indices, customers - tables, len(hashes))
        for indices in (contexts, words)
    ]
    yield from inbox.scatter(
        "joiners", _assign_shards(hashes, n_shards), hashes, *table_reuse_counts
    )


def _sample_parent_tables(
    parent: ParentStats, sweep: int, inbox: Inbox
) -> Iterator[Packet]:
    """Aggregate table counts for a shard's words, then sample their parent table counts and new context weights."""
    config = parent.model
    seed_prefix = f"{parent.model.seed} {sweep}"
    vocabulary, counts = inbox.read("vocabulary")
    shards, sizes, columns = inbox.read_with_senders("joiners")
    hashes, *table_reuse_counts = columns or (vocabulary[:0], counts[:0], counts[:0])
    request_indices = np.searchsorted(vocabulary, hashes)
    # Every token has exactly one successor, so a word's count as a context equals its count as a predicted word.
    context_tables, parent_customers = (
        counts - _sum_by_index(request_indices, reuse_counts, len(counts))
        for reuse_counts in table_reuse_counts
    )

    gamma_shape = np.array(
        [config.parent_strength / config.parent_discount + parent.n_tables]
    )
    parent_weight = sample_gamma(
        gamma_shape, np.zeros(1, np.uint64), f"{seed_prefix} parent"
    )
    new_table_weights = np.repeat(
        config.parent_discount * parent_weight / (parent.n_words + 1), len(counts)
    )
    parent_tables = sample_table_counts(
        parent_customers,
        new_table_weights,
        config.parent_discount,
        vocabulary,
        f"{seed_prefix} words",
    )
    context_weights = sample_gamma(
        config.strength / config.discount + context_tables,
        vocabulary,
        f"{seed_prefix} contexts",
    ).astype(np.float32)

    yield from inbox.reply(
        "offers",
        shards,
        sizes,
        context_weights[request_indices],
        parent_customers[request_indices],
        parent_tables[request_indices],
    )
    yield inbox.keep(
        "seating", context_tables, parent_customers, parent_tables, source=sweep
    )
    yield inbox.report("parent_customers", parent_customers.sum())
    yield inbox.report("parent_tables", parent_tables.sum())


def _send_stats_to_blocks(inbox: Inbox) -> Iterator[Packet]:
    """Send each block the counts and sampled seating statistics for its words and bigrams."""
    if requests := inbox.read("word_questions"):
        block_ids, sizes, request_indices = requests
        seating_stats = [
            values for packet in inbox.packets["seating"] for values in packet.arrays()
        ]
        stats = [
            values[request_indices]
            for values in (inbox.read("vocabulary")[1], *seating_stats)
        ]
        yield from inbox.reply("word_facts", block_ids, sizes, *stats)
    if requests := inbox.read("pair_questions"):
        block_ids, sizes, request_indices = requests
        customers = inbox.read("repeated")[0]
        table_reuse_counts = sum(
            customers - packet.arrays()[0] for packet in inbox.packets["tables"]
        )
        stats = (
            np.append([0, 1], customers)[request_indices],
            np.append([0, 0], table_reuse_counts)[request_indices],
        )
        yield from inbox.reply("pair_facts", block_ids, sizes, *stats)


def _score_block(
    parent_samples: list[ParentStats], n_train_tokens: int, n_shards: int, inbox: Inbox
) -> list:
    config = parent_samples[0].model
    tokens, hashes, lengths, held_out, is_null_id, doc_ids = inbox.read("block")
    contexts, words, _, bigram_indices = _extract_bigrams(tokens, hashes, n_shards)
    counts, *seating_stats = inbox.read("word_facts")
    customers, table_reuse_counts = inbox.read("pair_facts")

    mass = customers - config.discount * (
        customers - table_reuse_counts / len(parent_samples)
    )
    for sample_index, parent in enumerate(parent_samples):
        context_tables, parent_customers, parent_tables = seating_stats[
            3 * sample_index : 3 * sample_index + 3
        ]
        backoff_weights = (config.strength + config.discount * context_tables) / len(
            parent_samples
        )
        mass += (
            backoff_weights[contexts]
            * parent.probability(parent_customers, parent_tables)[words]
        )
    model_log_probs = np.log10(mass / (config.strength + counts)[contexts])
    baseline_log_probs = np.log10(
        (counts + _BASE_SMOOTHING)
        / (n_train_tokens + _BASE_SMOOTHING * (parent_samples[0].n_words + 1))
    )

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])

    return [
        pa.array(doc_ids.view(np.int64), mask=is_null_id),
        held_out,
        lengths,
        sum_per_document(np.minimum(counts, 1)[tokens]),
        np.full(len(lengths), n_train_tokens),
        sum_per_document(baseline_log_probs[tokens]),
        sum_per_document(model_log_probs[bigram_indices]),
    ]
