"""A hierarchical Pitman-Yor bigram model (Teh, 2006), trained on a whole corpus by Gibbs sampling.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that follow it.
Each table sends one customer to a shared root restaurant, whose base distribution is uniform over the vocabulary plus
one unknown word. The end-of-text token is also the first word's context. Nothing is pruned; words are 64-bit hashes.

Bigrams are sharded by bigram hash, so even the largest restaurant is spread over all tasks, and words are sharded by
word hash. In each sweep, the bigram shards resample their table counts given the latest word shard totals and send
back the deltas; the word shards then resample the root. This is the synchronous scheme of Newman et al.,
"Distributed algorithms for topic models" (2009).

Each restaurant's predictive probabilities are averaged over the Gibbs samples, which gives the back-off form

    p(word | context) = own(context, word) + backoff(context) * p(word)
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from canteiro.arguments import require_at_least
from canteiro.functions.names import named
from canteiro.llm.batches import combine_hashes, hash_words, split_batches
from canteiro.llm.documents import raw_text_or_empty
from canteiro.llm.parcels import ShardMessageCodec, Shard, assign_shards
from canteiro.llm.seating import RestaurantParams
from canteiro.llm.staging import RollingTable
from canteiro.scratch import scratch_scope

END_TOKEN = np.uint64(0x454E44)
SLICE_BYTES = 4 * 2**20

# A frequent word or bigram covers at least 1 in _FREQUENT_SHARE tokens, so there are at most 2 * _FREQUENT_SHARE.
_FREQUENT_SHARE = 2**18
_FREQUENT_MIN_COUNT = 32

MESSAGE_CODEC = ShardMessageCodec(
    {
        # Bigrams and their partial counts, sent to the bigram shards.
        **{"left": "u8", "right": "u8", "seen": "u4"},
        # Bigram shard state: its distinct words, plus each bigram's two word indices and customer and table counts.
        **{"words": "u8", "context": "i4", "dish": "i4", "customers": "i8"},
        **{"tables": "i8", "change": "i8", "mean_tables": "f8"},
        # Per-word count updates and lookup requests sent by a bigram shard, and the responses it receives.
        **{"reported": "u8", "more_tokens": "i8", "more_own": "i8", "more_sent": "i8"},
        **{"asked": "u8", "told_tables": "f4", "told_parent": "f4"},
        # Word shard state: each word's token count, table count as a context, and root customer and table counts.
        **{
            "vocabulary": "u8",
            "tokens": "i8",
            "own_tables": "i8",
            "root_customers": "i8",
            "root_tables": "i8",
        },
        **{"mean_own_tables": "f8", "mean_root": "f8"},
        # Model features, and the lookups made against them during scoring.
        **{"key": "u8", "weight": "f4", "count": "i8"},
        **{"frequent_key": "u8", "frequent_weight": "f4", "frequent_count": "i8"},
        **{"sought": "u8", "reader": "i8", "settled_reader": "i8"},
        **{
            "settled_size": "f8",
            "settled_weights": "f8",
            "settled_known": "f8",
            "settled_log_counts": "f8",
        },
    }
)
_PAIR_FIELDS = ("words", "context", "dish", "customers")
_SEATING_FIELDS = (*_PAIR_FIELDS, "tables", "change", "mean_tables", "opened")
_WORD_FIELDS = (
    "vocabulary",
    "tokens",
    "own_tables",
    "root_customers",
    "root_tables",
    "mean_own_tables",
    "mean_root",
)
FEATURE_FIELDS = ("key", "weight", "count")
FREQUENT_FEATURE_FIELDS = tuple(f"frequent_{name}" for name in FEATURE_FIELDS)


@dataclass(frozen=True)
class Sampler:
    """Gibbs sampler settings: per-level hyperparameters, burn-in and sample sweeps, and shard size in bytes of text."""

    contexts: RestaurantParams = RestaurantParams(discount=0.8, strength=10.0)
    root: RestaurantParams = RestaurantParams(discount=0.6, strength=10.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    shard_bytes: int = 8 * 2**20

    def __post_init__(self) -> None:
        require_at_least(0, burn_in=self.burn_in, seed=self.seed)
        require_at_least(1, samples=self.samples, shard_bytes=self.shard_bytes)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained bigram model. A text's log10 probability is the sum of its word and bigram weights.

    ``features`` stores the weights as shard messages. A word's weight is the log10 of its root probability times its
    back-off factor, or ``unknown_weight`` if it is out of vocabulary. A known bigram's weight is its log10 gain over
    backing off. Words also store their ``count`` among the ``n_tokens`` training tokens.
    """

    features: DataFrame
    shards: int
    n_tokens: int
    n_words: int
    unknown_weight: float


def token_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's context (the preceding token), the tokens, and the token count of each text."""
    words, offsets = hash_words(texts)
    tokens = np.insert(words, offsets[1:], END_TOKEN)
    return np.roll(tokens, 1), tokens, np.diff(offsets) + 1


def train_language_model(
    docs: DataFrame, sampler: Sampler = Sampler(), text_col: str = "text"
) -> LanguageModel:
    """Train on all rows, including duplicates. The same rows and seed give the same model regardless of partitioning.

    Text is split on ASCII whitespace and only A to Z are lowercased. Null or empty text counts as one end token. Empty
    input gives a model with an empty vocabulary that assigns probability 1 to the unknown word.
    """
    spark = docs.sparkSession
    texts = docs.select(raw_text_or_empty(text_col).alias("text"))
    total_bytes = docs.agg(F.sum(octet_length(named(text_col)))).first()[0] or 1
    sweep = _Sweep(sampler, math.ceil(total_bytes / sampler.shard_bytes))
    map_shards = MESSAGE_CODEC.each
    cogroup = MESSAGE_CODEC.meet
    feature_tables = [RollingTable(spark, "language-model") for _ in range(2)]
    with scratch_scope(spark):
        bigrams, seating, words = (
            RollingTable(spark, name) for name in ("pairs", "seats", "words")
        )
        partial_counts = texts.mapInArrow(
            sweep.count_pairs, MESSAGE_CODEC.layout("left", "right", "seen")
        )
        bigrams.replace(cogroup([partial_counts], _merge_pairs, *_PAIR_FIELDS))
        seating.replace(
            map_shards(bigrams.rows, _seat_repeated_pairs, *_SEATING_FIELDS)
        )
        updates = map_shards(
            bigrams.rows,
            sweep.report_pairs,
            "reported",
            "more_tokens",
            "more_own",
            "more_sent",
        )
        totals = ("n_words", "n_tokens", "root_size", "root_in_use")
        sweep = replace(
            sweep,
            **words.replace(
                cogroup([updates], _seat_words, *_WORD_FIELDS, *totals), *totals
            ),
        )

        for iteration in range(1, sampler.burn_in + sampler.samples + 1):
            sweep = replace(sweep, number=iteration)
            requests = map_shards(_select_fields(seating, "words"), sweep.ask, "asked")
            root = _select_fields(
                words, "vocabulary", "own_tables", "root_customers", "root_tables"
            )
            responses = cogroup(
                [root, requests], sweep.tell_sample, "told_tables", "told_parent"
            )
            resampled = cogroup(
                [seating.rows.drop("change"), responses],
                sweep.reseat_contexts,
                *_SEATING_FIELDS,
            )
            sweep = replace(
                sweep,
                root_size=sweep.root_size
                + seating.replace(resampled, "opened")["opened"],
            )
            deltas = _select_fields(seating, "words", "context", "dish", "change")
            updates = map_shards(
                deltas, sweep.report_changes, "reported", "more_own", "more_sent"
            )
            resampled = cogroup(
                [words.rows, updates], sweep.reseat_root, *_WORD_FIELDS, "root_in_use"
            )
            sweep = replace(sweep, **words.replace(resampled, "root_in_use"))
            sweep = replace(
                sweep, mean_unknown=sweep.mean_unknown + sweep.share * sweep.unknown
            )

        requests, means = map_shards(
            _select_fields(bigrams, "words"), sweep.ask, "asked"
        ), RollingTable(spark, "means")
        root = _select_fields(
            words, "vocabulary", "tokens", "mean_own_tables", "mean_root"
        )
        means.replace(
            cogroup([root, requests], sweep.tell_means, "told_tables", "told_parent")
        )
        # Use two passes to limit peak disk usage, which comes from holding the bigrams, their shuffle and the model.
        for parity, features in enumerate(feature_tables):
            in_pass, fields = col("shard") % 2 == parity, (
                *FEATURE_FIELDS,
                *FREQUENT_FEATURE_FIELDS,
            )
            inputs = [
                df.filter(in_pass)
                for df in (
                    bigrams.rows,
                    _select_fields(seating, "mean_tables"),
                    means.rows,
                )
            ]
            word_features = map_shards(root.filter(in_pass), sweep.weigh_words, *fields)
            features.replace(
                cogroup(inputs, sweep.weigh_pairs, *fields).union(word_features)
            )
    features = feature_tables[0].rows.union(feature_tables[1].rows)
    return LanguageModel(
        features,
        sweep.shards,
        sweep.n_tokens,
        sweep.n_words,
        math.log10(sweep.mean_unknown),
    )


def _select_fields(table: RollingTable, *fields: str) -> DataFrame:
    return table.rows.select("shard", "sender", *fields)


def _merge_pairs(shard: Shard) -> pa.RecordBatch:
    left, right = shard["left"], shard["right"]
    keys, inverse = np.unique(combine_hashes(left, right), return_inverse=True)
    key_idx = np.empty(len(keys), np.int64)
    key_idx[inverse] = np.arange(len(inverse))
    return shard.keep(
        **_index_words(left[key_idx], right[key_idx]),
        customers=np.bincount(inverse, shard["seen"]),
    )


def _index_words(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    words, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    return {
        "words": words,
        "context": inverse[: len(left)],
        "dish": inverse[len(left) :],
    }


def _seat_repeated_pairs(shard: Shard) -> pa.RecordBatch:
    """Initialize each repeated bigram with one table. Singletons always have exactly one, so sweeps skip them."""
    words = shard["words"]
    repeated = shard["customers"] > 1
    indexed = _index_words(
        words[shard["context"][repeated]], words[shard["dish"][repeated]]
    )
    customers = shard["customers"][repeated]
    zeros = np.zeros(repeated.sum())
    return shard.keep(
        **indexed,
        customers=customers,
        tables=zeros + 1,
        change=zeros,
        mean_tables=zeros,
        opened=0,
    )


def _seat_words(shard: Shard) -> pa.RecordBatch:
    vocabulary, word_idx = np.unique(shard["reported"], return_inverse=True)
    tokens, own, sent = (
        np.bincount(word_idx, shard[name])
        for name in ("more_tokens", "more_own", "more_sent")
    )
    zeros = np.zeros(len(vocabulary))
    state = dict(
        zip(_WORD_FIELDS, (vocabulary, tokens, own, sent, zeros + 1, zeros, zeros))
    )
    return shard.keep(
        **state,
        n_words=len(zeros),
        n_tokens=tokens.sum(),
        root_size=sent.sum(),
        root_in_use=len(zeros),
    )


@dataclass(frozen=True)
class _Sweep:
    """The global totals for one Gibbs sweep, and the per-shard operations that depend on them."""

    sampler: Sampler
    shards: int
    number: int = 0
    n_words: int = 0
    n_tokens: int = 0
    root_size: int = 0
    root_in_use: int = 0
    mean_unknown: float = 0.0

    @property
    def share(self) -> float:
        """This sweep's weight in the sample means (zero during burn-in)."""
        return (self.number > self.sampler.burn_in) / self.sampler.samples

    @property
    def root_mass(self) -> float:
        return self.sampler.root.strength + self.root_size

    @property
    def unknown(self) -> float:
        """The probability that the root generates any given word through a new table."""
        return (
            self.sampler.root.new_table_mass(self.root_in_use)
            / self.root_mass
            / (self.n_words + 1)
        )

    def count_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, SLICE_BYTES):
            left, right, _ = token_pairs(batch["text"])
            keys = combine_hashes(left, right)
            order = np.argsort(keys)
            starts = np.flatnonzero(np.append(True, np.diff(keys[order])))
            key_idx = order[starts]
            counts = np.diff(starts, append=len(keys))
            shard_ids = assign_shards(keys[key_idx], self.shards)
            yield MESSAGE_CODEC.scatter(
                shard_ids, left=left[key_idx], right=right[key_idx], seen=counts
            )

    def report_pairs(self, shard: Shard) -> pa.RecordBatch:
        words = shard["words"]
        own, sent = (
            np.bincount(shard[field], minlength=len(words))
            for field in ("context", "dish")
        )
        tokens = np.bincount(shard["dish"], shard["customers"], len(words))
        shard_ids = assign_shards(words, self.shards)
        return MESSAGE_CODEC.scatter(
            shard_ids, reported=words, more_tokens=tokens, more_own=own, more_sent=sent
        )

    def report_changes(self, shard: Shard) -> pa.RecordBatch:
        words = shard["words"]
        own, sent = (
            np.bincount(shard[field], shard["change"], len(words))
            for field in ("context", "dish")
        )
        words, own, sent = (
            values[(own != 0) | (sent != 0)] for values in (words, own, sent)
        )
        return MESSAGE_CODEC.scatter(
            assign_shards(words, self.shards),
            reported=words,
            more_own=own,
            more_sent=sent,
        )

    def ask(self, shard: Shard) -> pa.RecordBatch:
        """Build lookup requests for this shard's words. The words are sorted, so responses arrive in the same order."""
        return MESSAGE_CODEC.scatter(
            assign_shards(shard["words"], self.shards),
            shard.number,
            asked=shard["words"],
        )

    def tell_sample(self, shard: Shard) -> pa.RecordBatch:
        """Respond with a sample of the root distribution, given which the contexts are conditionally independent."""
        word_idx = np.searchsorted(shard["vocabulary"], shard["asked"])
        draws = self._rng(shard, 0).gamma(
            shard["root_customers"] - self.sampler.root.discount * shard["root_tables"]
        )
        parent_prob = draws[word_idx] / self.root_mass + self.unknown
        return shard.reply(
            "asked", told_tables=shard["own_tables"][word_idx], told_parent=parent_prob
        )

    def tell_means(self, shard: Shard) -> pa.RecordBatch:
        word_idx = np.searchsorted(shard["vocabulary"], shard["asked"])
        parent_prob = shard["mean_root"][word_idx] + self.mean_unknown
        return shard.reply(
            "asked",
            told_tables=shard["mean_own_tables"][word_idx],
            told_parent=parent_prob,
        )

    def reseat_contexts(self, shard: Shard) -> pa.RecordBatch:
        bigrams = {name: shard[name] for name in _PAIR_FIELDS}
        prev_tables = shard["tables"]
        other_tables = np.maximum(
            shard["told_tables"][bigrams["context"]] - prev_tables, 0
        )
        parent_prob = shard["told_parent"][bigrams["dish"]].astype(float)
        tables = self.sampler.contexts.draw_tables(
            bigrams["customers"], other_tables, parent_prob, self._rng(shard, 1)
        )
        delta = tables - prev_tables
        mean = shard["mean_tables"] + self.share * tables
        return shard.keep(
            **bigrams, tables=tables, change=delta, mean_tables=mean, opened=delta.sum()
        )

    def reseat_root(self, shard: Shard) -> pa.RecordBatch:
        state = {name: shard[name] for name in _WORD_FIELDS}
        params = self.sampler.root
        word_idx = np.searchsorted(state["vocabulary"], shard["reported"])
        vocab_size = len(state["vocabulary"])
        own_tables = state["own_tables"] + np.bincount(
            word_idx, shard["more_own"], vocab_size
        )
        customers = state["root_customers"] + np.bincount(
            word_idx, shard["more_sent"], vocab_size
        ).astype(np.int64)
        base_prob = np.full(vocab_size, 1 / (self.n_words + 1))
        tables = params.draw_tables(
            customers,
            self.root_in_use - state["root_tables"],
            base_prob,
            self._rng(shard, 2),
        )
        state.update(
            own_tables=own_tables,
            root_customers=customers,
            root_tables=tables,
            mean_own_tables=state["mean_own_tables"] + self.share * own_tables,
            mean_root=state["mean_root"]
            + self.share * (customers - params.discount * tables) / self.root_mass,
        )
        return shard.keep(**state, root_in_use=tables.sum())

    def weigh_pairs(self, shard: Shard) -> pa.RecordBatch:
        (words, context, target, counts), params = (
            shard[name] for name in _PAIR_FIELDS
        ), self.sampler.contexts
        tables = np.ones(len(counts))
        tables[counts > 1] = shard["mean_tables"]
        backoff_mass = (
            params.new_table_mass(shard["told_tables"].astype(float))[context]
            * shard["told_parent"][target]
        )
        gain = 1 + (counts - params.discount * tables) / backoff_mass
        return self._features(
            shard,
            counts,
            combine_hashes(words[context], words[target]),
            np.log10(gain),
            0 * counts,
        )

    def weigh_words(self, shard: Shard) -> pa.RecordBatch:
        counts = shard["tokens"]
        params = self.sampler.contexts
        backoff = params.new_table_mass(shard["mean_own_tables"]) / (
            params.strength + counts
        )
        weight = np.log10((shard["mean_root"] + self.mean_unknown) * backoff)
        return self._features(shard, counts, shard["vocabulary"], weight, counts)

    def _features(
        self, shard: Shard, occurrences: np.ndarray, *columns: np.ndarray
    ) -> pa.RecordBatch:
        is_frequent = occurrences >= max(
            self.n_tokens / _FREQUENT_SHARE, _FREQUENT_MIN_COUNT
        )
        arrays = [
            column[mask] for mask in (~is_frequent, is_frequent) for column in columns
        ]
        return shard.keep(
            **dict(zip((*FEATURE_FIELDS, *FREQUENT_FEATURE_FIELDS), arrays))
        )

    def _rng(self, shard: Shard, step: int) -> np.random.Generator:
        """Return a generator seeded by sweep, shard and step, so that task retries are deterministic."""
        return np.random.default_rng(
            [self.sampler.seed, self.number, shard.number, step]
        )
