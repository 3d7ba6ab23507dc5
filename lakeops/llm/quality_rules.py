"""Rules that keep ordinary prose, as column expressions only.

Besides counts of words, symbols and repetitions, a text is compared with references for
its language: how its characters spread over classes, and how often the language's
commonest words occur.  The distance is the Jensen-Shannon divergence in bits, 0 for equal
and 1 for disjoint distributions.  Short texts spread by chance, so each comparison has a
minimum length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.llm.frames import packed, unpacked

# Shares of characters in edited prose: small or caseless letters and marks, capitals, digits,
# punctuation, other signs, and gaps between words.
CHARACTER_SHARES = [0.775, 0.03, 0.01, 0.025, 0.002, 0.158]
# Shares of the ten commonest words among all words of edited prose.
WORD_SHARES = {
    "en": {"the": 0.060, "of": 0.030, "and": 0.027, "to": 0.025, "a": 0.021, "in": 0.020, "is": 0.010, "that": 0.010,
           "it": 0.009, "was": 0.009},
    "de": {"der": 0.033, "die": 0.033, "und": 0.028, "in": 0.018, "den": 0.013, "von": 0.011, "zu": 0.011, "das": 0.011,
           "mit": 0.009, "sich": 0.008},
    "fr": {"de": 0.050, "la": 0.030, "le": 0.024, "et": 0.022, "les": 0.020, "des": 0.017, "en": 0.014, "du": 0.012,
           "un": 0.011, "une": 0.010},
    "es": {"de": 0.055, "la": 0.036, "que": 0.030, "el": 0.027, "en": 0.025, "y": 0.025, "los": 0.016, "se": 0.012,
           "las": 0.011, "del": 0.011},
}
MAX_CHARACTER_DIVERGENCE = 0.05
MAX_WORD_DIVERGENCE = 0.07
MIN_CHARACTERS = 200
MIN_WORDS = 100

_GAPS = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]+"


def divergence(counts: Column, total: Column, shares: list[float]) -> Column:
    """Jensen-Shannon divergence, in bits, of an array of counts summing to ``total`` from reference shares."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = F.zip_with(counts, F.array(*[F.lit(s) for s in shares]), lambda c, q: part(c / total, q) + part(q, c / total))
    return F.when(total > 0, F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2)


def _step(df: DataFrame, **new: Column) -> DataFrame:
    """Add columns that later expressions use many times.

    They pass through a one-row generator, so that they are computed once per row
    instead of being copied into every expression that names them.
    """
    kept = [c for c in df.columns if c not in new]
    made = df.select(*kept, F.explode(F.array(F.struct(*[v.alias(k) for k, v in new.items()]))).alias("made"))
    return made.select(*kept, *[F.col("made").getField(k).alias(k) for k in new])


def _repeat_words(runs: str) -> Column:
    """Words covered by the three-word windows that start at the sorted positions ``runs``."""
    return F.aggregate(F.transform(runs, lambda p, k: F.coalesce(F.least(F.get(runs, k + 1) - p, F.lit(3)), F.lit(3))),
                       F.lit(0).cast("bigint"), lambda a, x: a + x)


def _measured(rows: DataFrame) -> DataFrame:
    """Word list, repeated windows and character counts of the column ``text``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _step(rows, words=F.filter(F.split(text, _GAPS), lambda w: w != ""))
    window = F.transform("words", lambda w, i: F.struct(
        F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at")))
    rows = _step(rows, joined=F.array_join("words", ""),
                 windows=F.sort_array(F.slice(window, 1, F.greatest(F.size("words") - 2, F.lit(0)))))
    again = F.filter("windows", lambda w, i: (w["hash"] == F.get("windows", i + 1)["hash"])
                     | ((i > 0) & (w["hash"] == F.get("windows", i - 1)["hash"])))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = _step(rows, runs=F.sort_array(F.transform(again, lambda w: w["at"])), lines=lines,
                 capitals=F.regexp_replace("joined", r"[\p{L}\p{M}&&[^\p{Lu}]]+", ""))
    digits, points = F.regexp_replace("capitals", r"\p{Lu}+", ""), r"\p{Nd}+"
    return _step(rows, n_words=F.size("words").cast("bigint"), word_chars=F.length("joined").cast("bigint"),
                 n_symbols=(F.length("joined") - F.length(F.regexp_replace("joined", _SYMBOLS, ""))).cast("bigint"),
                 n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"),
                 n_repeat_words=_repeat_words("runs"), n_not_small=F.length("capitals"), n_no_letter=F.length(digits),
                 n_sign=F.length(F.regexp_replace(digits, points, "")),
                 n_other=F.length(F.regexp_replace(digits, r"[\p{Nd}.,;:!?'\"()\-¿¡«»„“”’–]+", "")))


def _character_divergence() -> Column:
    gaps = F.greatest(F.col("n_words") - 1, F.lit(0))
    counts = [F.col("word_chars") - F.col("n_not_small"), F.col("n_not_small") - F.col("n_no_letter"),
              F.col("n_no_letter") - F.col("n_sign"), F.col("n_sign") - F.col("n_other"), F.col("n_other"), gaps]
    return divergence(F.array(*counts), F.col("word_chars") + gaps, CHARACTER_SHARES)


def _word_divergence(rows: DataFrame) -> DataFrame:
    """Divergence from the nearest language; languages share one pass that picks out common words."""
    every = sorted({w for shares in WORD_SHARES.values() for w in shares})
    rows = _step(rows, common=F.filter("words", lambda w: w.isin(every)))
    rows = _step(rows, tally=F.transform(F.array(*[F.lit(w) for w in every]),
                                         lambda v: F.size(F.filter("common", lambda w: w == v))))
    counts = {k: F.array(*[F.get("tally", F.lit(every.index(w))) for w in shares]) for k, shares in WORD_SHARES.items()}
    rows = _step(rows, **counts)
    far = []
    for k, shares in WORD_SHARES.items():
        other = F.col("n_words") - F.aggregate(k, F.lit(0), lambda a, x: a + x)
        far.append(divergence(F.concat(k, F.array(other)), F.col("n_words"), [*shares.values(), 1 - sum(shares.values())]))
    return _step(rows, word_divergence=F.least(*far))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = None) -> DataFrame:
    """``docs`` plus the counts, ``base_failed``, both divergences and the verdict ``kept``.

    Words are runs of characters other than ASCII white space.  ``base_failed`` holds for
    texts under 50 words (NULL and empty ones too) and where over half of the words lie in
    three-word windows that occur again in the text.  ``kept`` also asks that characters
    and common words spread as in prose, where the text is long enough to tell.  Common
    words say nothing about a language without reference: texts that ``lang_col`` gives such
    a language (codes like ``pl`` or ``pt-BR``) are judged without them.  Texts of unknown
    language are compared with every reference.  Columns named like a new one are replaced.
    """
    names = {"id": id_col, "text": text_col} | ({"lang": lang_col} if lang_col else {})
    rows = _word_divergence(_measured(packed(docs, **names)))
    rows = _step(rows, base_failed=(F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
                 character_divergence=_character_divergence())
    code = F.lower(F.regexp_extract("lang", "^[A-Za-z]*", 0)) if lang_col else F.lit("")
    comparable = F.coalesce(code, F.lit("")).isin("", *WORD_SHARES)
    odd = (((F.col("word_chars") >= MIN_CHARACTERS) & (F.col("character_divergence") > MAX_CHARACTER_DIVERGENCE))
           | (comparable & (F.col("n_words") >= MIN_WORDS) & (F.col("word_divergence") > MAX_WORD_DIVERGENCE)))
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "character_divergence",
           "word_divergence"]
    return unpacked(rows, docs.columns, names, {**{c: F.col(c) for c in new}, "kept": ~F.col("base_failed") & ~odd})
