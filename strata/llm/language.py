"""Language by cross-parsing entropy.

A text is cut into phrases, each the longest run of characters that occurs
somewhere in a reference text.  Written in the reference's language, it needs
few long phrases; in another, many short ones.  With a reference of n
characters a phrase costs about log(n) to point at, so the language with the
smallest ``phrases * log(n)`` wins.

The references' suffix automata give the longest match.  Following one over a
text, with a return to its start where no match goes on, is a plain table of
moves, so all blocks of a batch of texts step through it together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import limit_batches

# Reference characters taken of each language, at most.
REFERENCE_CHARS = 12_000
# Labelled documents of each language that give them, at most.
REFERENCE_DOCS = 60
# A phrase never crosses a block of this many characters of a text.
BLOCK = 256
# Blocks that step together.
LANES = 1 << 15

UNKNOWN = "und"


def letters(text: str) -> str:
    """Lower-cased letters; every run of other characters becomes one space."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Moves of the smallest automaton that accepts every substring of ``text``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for char in text:
        new, state = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while state >= 0 and char not in moves[state]:
            moves[state][char] = new
            state = link[state]
        if state >= 0:
            target = moves[state][char]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and moves[state].get(char) == target:
                    moves[state][char] = copy
                    state = link[state]
        last = new
    return moves


@dataclass(frozen=True)
class LanguageModel:
    """Per language a move table over ``alphabet`` and the cost of a phrase.

    An entry is ``2 * next state``, plus 1 where a new phrase begins.
    """

    alphabet: str
    tables: dict[str, np.ndarray]
    cost: dict[str, float]


def model_of(references: dict[str, str]) -> LanguageModel:
    """Build the tables from one reference text per language."""
    references = {k: letters(v) for k, v in sorted(references.items())}
    alphabet = "".join(sorted({*"".join(references.values()), " "}))
    tables, cost = {}, {}
    for lang, text in references.items():
        moves = suffix_automaton(text)
        # The first column is for characters that no reference holds.
        table = np.full((len(moves), len(alphabet) + 1), -1, np.int32)
        for state, out in enumerate(moves):
            for char, target in out.items():
                table[state, alphabet.index(char) + 1] = 2 * target
        # What follows the start, or no match, begins a phrase.
        start = np.maximum(table[0], 0) + 1
        table[0] = start
        tables[lang] = np.where(table < 0, start, table)
        cost[lang] = float(np.log(max(len(text), 2)))
    return LanguageModel(alphabet, tables, cost)


def learn(
    docs: DataFrame, chars: int = REFERENCE_CHARS, references: int = REFERENCE_DOCS
) -> LanguageModel:
    """Build a model from labelled documents ``(doc_id, text, lang)``.

    Each language's reference is the joined openings of at most ``references``
    documents, chosen by a hash of their id, ``chars`` characters in all.
    """
    limit_batches(docs.sparkSession)
    share = max(1, chars // references)
    rows = docs.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'").select(
        "lang", F.struct(F.xxhash64("doc_id"), F.substring("text", 1, share).alias("text")).alias("pick")
    )
    # A bounded number of smallest picks per language, kept small before the shuffle.
    picks = rows.groupBy("lang", F.pmod(F.xxhash64("pick"), F.lit(references)).alias("slot")).agg(
        F.min("pick").alias("pick")
    )
    texts: dict[str, list[str]] = {}
    for row in picks.orderBy("lang", "slot").collect():
        texts.setdefault(row["lang"], []).append(row["pick"]["text"])
    return model_of({lang: " ".join(parts) for lang, parts in texts.items()})


def _codes(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Column numbers of all texts' letters end to end, and each text's length.

    Runs of other characters count as one space, as in :func:`letters`.
    """
    flat = np.frombuffer("".join(t.lower() + "\n" for t in texts).encode("utf-32-le"), "<u4")
    lengths = np.array([len(t.lower()) + 1 for t in texts])
    column = np.zeros(0x110000, np.uint16)
    # Marked first, then looked up: sorting them all would take a copy of the texts.
    column[flat] = 1
    seen = np.flatnonzero(column)
    column[seen] = 0
    column[[c for c in seen.tolist() if not chr(c).isalpha()]] = model.alphabet.index(" ") + 1
    for i, char in enumerate(model.alphabet):
        column[ord(char)] = i + 1
    codes = column[flat]
    space = codes == model.alphabet.index(" ") + 1
    keep = ~space
    keep[1:] |= ~space[:-1]
    # Every text has at least its line feed.
    kept = np.add.reduceat(keep, np.cumsum(lengths) - lengths, dtype=np.int64)
    return codes[keep], kept


def phrases(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Cost of each text (rows) in each language (columns)."""
    codes, lengths = _codes(texts, model)
    blocks = -(-lengths // BLOCK)
    owner = np.repeat(np.arange(len(texts)), blocks)
    first = np.concatenate(([0], np.cumsum(lengths)[:-1])).astype(np.int64)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begin = first[owner] + nth * BLOCK
    size = np.minimum(BLOCK, lengths[owner] - nth * BLOCK)
    result = np.zeros((len(texts), len(model.tables)))
    order = np.argsort(-size, kind="stable")
    for at in range(0, len(order), LANES):
        lanes = order[at : at + LANES]
        left = size[lanes]
        active = np.searchsorted(-left, -np.arange(left[0]), "left")
        for k, (lang, table) in enumerate(model.tables.items()):
            flat, width = table.ravel(), table.shape[1]
            state, count = np.zeros(len(lanes), np.int32), np.zeros(len(lanes), np.int32)
            for step in range(left[0]):
                n = active[step]
                move = flat[state[:n] * width + codes[begin[lanes[:n]] + step]]
                count[:n] += move & 1
                state[:n] = move >> 1
            result[:, k] += np.bincount(owner[lanes], count, len(texts)) * model.cost[lang]
    return result


def predict(text: str | Column, model: LanguageModel) -> Column:
    """``struct<lang, score>`` of a text column.

    ``score`` is the winner's lead over the next language, from 0 (a tie,
    which goes to the first by name) to 1.  A text that is NULL or has no
    letter is ``und`` with score 0, as is every text if nothing was learned.
    """
    names = list(model.tables)

    @F.arrow_udf("struct<lang:string,score:double>")
    def cheapest(texts: pa.Array) -> pa.Array:
        texts = [t or "" for t in texts.to_pylist()]
        rows = [{"lang": UNKNOWN, "score": 0.0} for _ in texts]
        real = [i for i, t in enumerate(texts) if any(map(str.isalpha, t))] if names else []
        if real:
            costs = phrases([texts[i] for i in real], model)
            best = costs.argmin(axis=1)
            low = costs.min(axis=1)
            costs[np.arange(len(real)), best] = np.inf
            lead = 1 - low / np.minimum(costs.min(axis=1), 1e300)
            for i, lang, score in zip(real, best.tolist(), lead.tolist(), strict=True):
                rows[i] = {"lang": names[lang], "score": score}
        return pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return cheapest.asNondeterministic()(text)
