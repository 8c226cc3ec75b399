"""Groups of words that differ in one letter, such as typing errors and their correct forms.

Two words one edit apart have nearly the same letters: as binary vectors with a
place for every letter and repeat of it, their Hamming distance is at most two.
The places are partitioned by letter into five parts. The edit touches at most two
of them, so some three parts are equal in both words, and each choice of three
gives a signature. Half of a word also stays as it is, at its start or its end;
with it in the key, very common sets of letters spread over many groups. Words
that share a key are joined and compared exactly.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlake.llm.common import stored

#: Letters about in order of frequency, so that dealing them out in turn gives parts of like weight.
LETTERS = "etaoinshrdlcumwfgypbvkjxqz" + "".join(map(chr, range(0xC0, 0x100)))
PARTS = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in every text; only A to Z are lower-cased. A null text has none."""
    runs = F.regexp_extract_all(F.translate(F.col(text_col), _UPPER, _LOWER), F.lit("([a-zÀ-ÿ]+)"))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word"))


def signatures(word: Column) -> Column:
    """The word's letters in order, without those of two parts, for each choice of two."""
    known = F.regexp_replace(word, f"[^{LETTERS}]", "")  # other characters say nothing about where two words may meet
    letters = F.array_join(F.sort_array(F.split(known, "")), "")
    parts = [LETTERS[i::PARTS] for i in range(PARTS)]
    return F.array_distinct(F.array(*(F.translate(letters, a + b, "") for a, b in combinations(parts, 2))))


def halves(word: Column) -> Column:
    """The start and the end of the word by half its length, and by half the length of a word one shorter."""
    length = F.char_length(word)
    sizes = [F.floor(length / 2).cast("int"), F.floor((length - 1) / 2).cast("int")]
    return F.array_distinct(F.array(*(half for n in sizes for half in (
        F.concat(F.lit("<"), F.substring(word, F.lit(1), n)), F.concat(F.lit(">"), F.substring(word, length - n + 1, n))))))


def letter_vector(word: Column) -> Column:
    """A binary vector of the word's letters: for each of a to z, whether it occurs and whether it does so again."""
    times = [F.char_length(word) - F.char_length(F.translate(word, letter, "")) for letter in _LOWER]
    return reduce(Column.bitwiseOR, (F.when(n == 0, F.lit(0)).when(n == 1, F.lit(1 << 2 * i)).otherwise(F.lit(3 << 2 * i)).cast("long")
                                     for i, n in enumerate(times)))


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of distinct words in ``word`` with one inserted, deleted or replaced character, in code-point order, with their ``n``."""
    # Both lists are columns first: Spark computes common parts of an expression once there, but not inside explode.
    word = F.col("word")
    keyed = (words.select("word", "n", letter_vector(word).alias("vector"), signatures(word).alias("signatures"), halves(word).alias("halves"))
             .select("word", "n", "vector", "halves", F.explode("signatures").alias("letters"))
             .select("word", "n", "vector", "letters", F.explode("halves").alias("half"))
             .select(F.xxhash64("letters", "half").alias("key"), "word", "n", "vector"))
    left, right = (keyed.select("key", word.alias(x), F.col("n").alias(f"n_{x}"), F.col("vector").alias(f"vector_{x}")) for x in "ab")
    near = F.bit_count(F.col("vector_a").bitwiseXOR(F.col("vector_b"))) <= 2
    one_edit = near & (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)
    return left.join(right.withColumnRenamed("key", "_key"), (F.col("key") == F.col("_key")) & one_edit).select("a", "n_a", "b", "n_b").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where its ``form`` leads, from form to form. Each step over all words doubles the distance."""
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        above = found.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        found = stored(found.join(above, F.col("root") == F.col("_at"), "left")
                       .select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "word-roots")
        if found.filter("moved").isEmpty():
            return found.drop("moved")
        found = found.drop("moved")


def group_spellings(runs: DataFrame, min_chars: int = 5, min_count: int = 3, factor: int = 2, word_col: str = "word") -> DataFrame:
    """Find the near words, the correct form and the root of every word.

    ``runs`` has a row for each occurrence of a word. Words of at least
    ``min_chars`` code points and ``min_count`` occurrences (``n``) are judged.
    Two are near if they differ by exactly one inserted, deleted or replaced code
    point. A word's ``form`` is its near word of the largest n (``form_n``), the
    first in code-point order among equals, if that n is at least ``factor`` (over
    1) times the word's own. ``root`` is reached by following forms to the last.

    One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and
    ``form_n``; without a form it is null and the word its own root. Null words
    are left out, other columns ignored, and an empty table gives no rows.
    """
    words = stored(runs.groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n")).filter(F.col("n") >= min_count), "word-counts")
    words = words.filter(F.char_length("word") >= min_chars)  # here, so that it is not asked of every occurrence
    pairs = near_pairs(words).select(F.explode(F.array(
        F.struct(F.col("a").alias("of"), F.col("b").alias("other"), F.col("n_b").alias("times")),
        F.struct(F.col("b").alias("of"), F.col("a").alias("other"), F.col("n_a").alias("times")))).alias("pair")).select("pair.*")
    best = F.min(F.struct((-F.col("times")).alias("less"), "other")).alias("best")
    near = pairs.groupBy("of").agg(F.count("*").alias("n_near"), best)
    has_form = -F.col("best.less") >= factor * F.col("n")
    judged = stored(words.join(near, F.col("word") == F.col("of"), "left").select(
        "word", F.when(has_form, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, -F.col("best.less")).alias("form_n")), "word-forms")
    last = roots(judged.filter("form is not null")).withColumnRenamed("word", "_of")
    return (judged.join(last, F.col("word") == F.col("_of"), "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
