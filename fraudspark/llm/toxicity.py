"""Score texts for toxicity by compression distance.

Two Zstandard dictionaries are made, one of ordinary and one of toxic text.
Each text is cut into short overlapping windows, and every window is compressed
with both.  A window that gets shorter with the toxic dictionary holds
something that toxic texts have in common, whatever the language.

The toxic dictionary is the ordinary one plus the passages that set toxic
texts apart, so ordinary words gain nothing from it and the difference is
free of their noise.  How much each gain in bytes says is measured on further
labelled texts, summed over the windows and calibrated to a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudspark.llm.columns import add_from_texts, col, pack_row, read, unpack_row

#: Labelled texts of each class to sample for fitting; those with more characters
#: than the second number are left out.  Together they bound what the driver holds.
TEXTS_PER_CLASS = 4_000
LONGEST_TRAINING_TEXT = 20_000
#: Bytes of a window, and from the start of one to the next.
WINDOW, STEP = 48, 36
ORDINARY_BYTES = 40_000
#: Bytes of the runs that passages are made of.  Long ones tell word stems
#: apart, short ones also find short words.
GRAMS = (7, 5)
#: How much more often a passage occurs in toxic texts than in ordinary ones.
LEAST_RATIO = 4
#: Parts of the sample; passages are judged on texts of parts they do not come from.
FOLDS = 4
#: Signs that end a word.
BREAKS = bytes.maketrans(b"\t\n\v\f\r.,;:!?\"'()[]{}<>|/", b" " * 23)
#: Gains are told apart between these bounds.
LOWEST_GAIN, HIGHEST_GAIN = -2, 10
#: Probability from which a text counts as toxic.
THRESHOLD = 0.7


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    #: What each gain adds to the evidence, from LOWEST_GAIN on.
    evidence: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def scorer(self) -> Callable[[bytes], float]:
        gains = gain_counter(self.ordinary, self.toxic)
        return lambda text: float(self.probability(self.strength(gains(text))))

    def strength(self, gains: np.ndarray) -> np.ndarray:
        """The summed evidence of texts, over what chance adds up to in as many windows."""
        return gains @ self.evidence / np.sqrt(np.maximum(gains.sum(-1), 1))

    def probability(self, strength: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * strength + self.intercept, -30, 30)))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, min_match=3, write_content_size=False, write_dict_id=False)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


def gain_counter(ordinary: bytes, toxic: bytes) -> Callable[[bytes], np.ndarray]:
    """The function from a text to its number of windows by gain."""
    plain, harsh = _compressor(ordinary).compress, _compressor(toxic).compress

    def count(text: bytes) -> np.ndarray:
        text = spaced_words(text)
        windows = [text[i:i + WINDOW] for i in range(0, max(1, len(text) - WINDOW + STEP), STEP)]
        gains = [len(plain(w)) - len(harsh(w)) for w in windows if w]
        return np.bincount(np.clip(np.array(gains, int), LOWEST_GAIN, HIGHEST_GAIN) - LOWEST_GAIN,
                           minlength=HIGHEST_GAIN - LOWEST_GAIN + 1)

    return count


def spaced_words(text: bytes) -> bytes:
    """The text in lower case, with one space before and after each word."""
    words = text.decode(errors="replace").lower().encode().translate(BREAKS).split()
    return b" %b " % b" ".join(words)


def without_near_copies(texts: list[bytes], hashes: int = 16) -> list[bytes]:
    """The texts that do not share half of their word pairs with an earlier one,
    estimated from the pairs with the smallest hashes.

    Copies would make any word of theirs look characteristic."""
    kept, holders = [], {}
    for text in texts:
        words = text.split()
        pairs = sorted({crc32(b" ".join(p)) for p in zip(words, words[1:] or [b""])})[:hashes]
        shared = Counter(i for pair in pairs for i in holders.get(pair, ()))
        if not shared or 2 * max(shared.values()) < len(pairs):
            for pair in pairs:
                holders.setdefault(pair, []).append(len(kept))
            kept.append(text)
    return kept


def _gram_counts(texts: list[bytes], size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The runs of ``size`` bytes, as numbers, and how many texts hold them:
    first at least once, then at least twice."""
    found: tuple[list, list] = ([np.zeros(0, "<u8")], [np.zeros(0, "<u8")])
    for text in texts:
        if len(text) >= size:
            padded = np.zeros((len(text) - size + 1, 8), np.uint8)
            padded[:, :size] = np.lib.stride_tricks.sliding_window_view(
                np.frombuffer(text, np.uint8), size)
            grams, times = np.unique(padded.view("<u8"), return_counts=True)
            found[0].append(grams)
            found[1].append(grams[times > 1])
    return [np.unique(np.concatenate(f), return_counts=True) for f in found]


def _log_likelihood_ratio(n: np.ndarray, of_n: int, k: np.ndarray, of_k: int) -> np.ndarray:
    """How strongly n of ``of_n`` and k of ``of_k`` speak for different shares."""
    def fit(hits, of, share):
        return hits * np.log(np.maximum(share, 1e-12)) \
            + (of - hits) * np.log(np.maximum(1 - share, 1e-12))

    both = (n + k) / (of_n + of_k)
    return 2 * (fit(n, of_n, n / of_n) + fit(k, of_k, k / of_k) - fit(n, of_n, both)
                - fit(k, of_k, both))


def telling_grams(toxic: list[bytes], ordinary: list[bytes], size: int) -> dict[bytes, int]:
    """Runs that toxic texts hold, or repeat, more often than chance explains,
    and in how many of them.

    The evidence needed grows with the number of runs compared, not with the
    number of texts, so words of a rare language count as soon as they are sure."""
    telling: dict[bytes, int] = {}
    of_toxic, of_ordinary = _gram_counts(toxic, size), _gram_counts(ordinary, size)
    needed = 2 * np.log(max(2, len(of_toxic[0][0])))
    for (grams, n), (usual, times) in zip(of_toxic, of_ordinary):
        usual, times = np.append(usual, np.uint64(2 ** 64 - 1)), np.append(times, 0)
        at = np.searchsorted(usual, grams)
        k = np.where(usual[at] == grams, times[at], 0)
        sure = (_log_likelihood_ratio(n, len(toxic), k, len(ordinary)) >= needed) \
            & (n / len(toxic) >= LEAST_RATIO * (k + 0.5) / len(ordinary))
        for gram, count in zip(grams[sure], n[sure]):
            gram = int(gram).to_bytes(8, "little")[:size]
            telling[gram] = max(telling.get(gram, 0), int(count))
    return telling


def characteristic_passages(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Passages that set toxic texts apart from ordinary ones.

    Runs across words count only where no telling word explains them: they find
    phrases of harmless words, but not the neighbours of an insult."""
    passages: list[bytes] = []
    phrases: dict[bytes, int] = {}
    for size in GRAMS:
        telling = telling_grams(toxic, ordinary, size)
        within = {gram: n for gram, n in telling.items() if b" " not in gram[1:-1]}
        more = _join_grams(within, size)
        passages = [p for p in more if not any(p in known for known in passages)] + passages
        if size == max(GRAMS):
            phrases = {gram: n for gram, n in telling.items() if gram not in within}
    words = b"\n".join(passages)
    phrases = {gram: n for gram, n in phrases.items()
               if not any(part.strip() and part in words for part in _word_parts(gram))}
    return _join_grams(phrases, max(GRAMS)) + passages


def _word_parts(gram: bytes) -> list[bytes]:
    """The words of a run, each with the spaces around it."""
    cuts = [-1, *[i for i, sign in enumerate(gram) if sign == 32], len(gram)]
    return [gram[max(0, start):end + 1] for start, end in zip(cuts, cuts[1:])]


def _join_grams(telling: dict[bytes, int], size: int) -> list[bytes]:
    """Passages of overlapping runs, rarest first.

    Starts from the commonest run and extends it while at least half of its
    texts go on in the same way."""
    after: dict[bytes, list[bytes]] = {}
    before: dict[bytes, list[bytes]] = {}
    for gram in telling:
        after.setdefault(gram[:-1], []).append(gram)
        before.setdefault(gram[1:], []).append(gram)
    passages: list[bytes] = []
    used: set[bytes] = set()
    for seed in sorted(telling, key=lambda g: (-telling[g], g)):
        if seed in used:
            continue
        used.add(seed)
        passage = seed
        for follow, add in ((lambda p: after.get(p[1 - size:], ()), lambda p, g: p + g[-1:]),
                            (lambda p: before.get(p[:size - 1], ()), lambda p, g: g[:1] + p)):
            while more := [g for g in follow(passage)
                           if g not in used and 2 * telling[g] >= telling[seed]]:
                best = max(more, key=lambda g: (telling[g], g))
                used.add(best)
                passage = add(passage, best)
        passages.append(passage)
    return passages[::-1]


def _sample(labels: DataFrame, shares: dict[int, int], per_class: int) -> DataFrame:
    """Up to ``per_class`` rows of each label, by a hash of their ids.

    Only about twice as many are compared, however many there are."""
    def of(label: int) -> DataFrame:
        thin = max(1, shares.get(label, 0) // (2 * per_class))
        rows = labels.where((F.col("label") == label)
                            & (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(thin)) == 0))
        return rows.orderBy(F.xxhash64("id"), "id").limit(per_class)

    return of(0).unionByName(of(1))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                 id_col: str = "doc_id", texts: DataFrame | None = None) -> ToxicityModel:
    """Fit on a bounded sample of labelled texts, repeated texts counted once.

    The sample is drawn from ids and labels alone, and only its own texts are
    fetched, from ``texts`` if ``labelled`` has none.  Without texts of both
    classes the model scores everything 0.
    """
    labels = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    shares = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    chosen = labels.sparkSession.createDataFrame(
        _sample(labels, shares, TEXTS_PER_CLASS).collect(), labels.schema)
    rows = (labelled if texts is None else texts).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.join(F.broadcast(chosen), "id").where(F.length("text") <= LONGEST_TRAINING_TEXT)
    by_label: dict[int, list[bytes]] = {0: [], 1: []}
    for row in found.select("label", "text").collect():
        by_label[row["label"]].append(spaced_words(row["text"].encode()))
    return fit_on_texts(by_label[0], by_label[1], shares)


def fit_on_texts(ordinary: list[bytes], toxic: list[bytes],
                 shares: dict[int, int]) -> ToxicityModel:
    """Fit on texts as ``spaced_words`` gives them; ``shares`` are the numbers of
    ordinary (0) and toxic (1) texts that the sample stands for.

    The dictionaries come from all texts.  What a gain says is measured on each
    part of the sample with dictionaries of the other parts."""
    ordinary, toxic = (without_near_copies(sorted(set(of))) for of in (ordinary, toxic))
    if len(ordinary) < 2 or len(toxic) < 2:
        return ToxicityModel(b"-" * 8, b"-" * 8, np.zeros(HIGHEST_GAIN - LOWEST_GAIN + 1), 0, -30)
    rng = np.random.default_rng(7)
    ordinary, toxic = ([of[i] for i in rng.permutation(len(of))] for of in (ordinary, toxic))
    folds = min(FOLDS, len(ordinary), len(toxic))
    of_ordinary, of_toxic = [], []
    for fold in range(folds):
        rest = [[t for i, t in enumerate(of) if i % folds != fold] for of in (ordinary, toxic)]
        gains = gain_counter(*_dictionaries(*rest))
        of_ordinary += [gains(text) for text in ordinary[fold::folds]]
        of_toxic += [gains(text) for text in toxic[fold::folds]]
    of_ordinary, of_toxic = np.array(of_ordinary), np.array(of_toxic)
    rates = [(of.sum(0) + 1) / (of.sum() + 1) for of in (of_toxic, of_ordinary)]
    model = ToxicityModel(*_dictionaries(ordinary, toxic), np.log(rates[0] / rates[1]))
    x = model.strength(np.concatenate([of_ordinary, of_toxic]))
    y = np.repeat([0, 1], [len(of_ordinary), len(of_toxic)])
    weights = np.repeat([shares[0] / len(of_ordinary), shares[1] / len(of_toxic)],
                        [len(of_ordinary), len(of_toxic)]) / sum(shares.values())
    model.slope, model.intercept = _logistic(x, y, weights)
    return model


def _dictionaries(ordinary: list[bytes], toxic: list[bytes]) -> tuple[bytes, bytes]:
    sample = b" ".join(text[:300] for text in ordinary)[:ORDINARY_BYTES].ljust(8)
    return sample, sample + b"".join(characteristic_passages(toxic, ordinary))


def _logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a weighted logistic regression, by Newton steps."""
    inputs, beta = np.stack([np.clip(x, -20, 20), np.ones(len(x))], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-inputs @ beta))
        slope = inputs.T @ (weights * (y - p)) - 1e-4 * beta
        curve = (inputs * (weights * p * (1 - p))[:, None]).T @ inputs + 1e-4 * np.eye(2)
        beta += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(max(beta[0], 0)), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (by default all) and ``toxicity``, from 0 to 1.

    Whole texts are scored; a NULL text counts as empty, which has no evidence.
    """
    def start():
        scorer = model.scorer()
        return lambda text: (scorer(text),)

    return add_from_texts(docs, text_col, "toxicity double", start, keep)


def held_out(id_col: str) -> Column:
    """A third of the ids, which no model may learn from."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def fit_on_labels(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model of a folder's labelled documents, without the held-out ones."""
    labels = read(spark, data_dir, "labels").where(~held_out("doc_id")).select("doc_id", "toxic")
    return fit_toxicity(labels, texts=read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    scored = score_toxicity(read(spark, data_dir, "documents"), fit_on_labels(spark, data_dir),
                            keep=["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"),
                         F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text does not count as toxic."""
    scored = score_toxicity(docs.select(pack_row(docs).alias("row"), col(text_col).alias("text")),
                            model, keep=["row"])
    return scored.where(F.col("toxicity") < THRESHOLD).select(*unpack_row("row", docs.columns, {}))
