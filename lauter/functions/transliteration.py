"""Transliterate any script to ASCII using the ICU rules that ship with Spark.

Spark collects a table's distinct characters, each is transliterated once, and the resulting lookup
runs as a native column expression. The lookup is bounded by the size of Unicode, regardless of
table size. Letters with no ICU rule fall back to a romanisation derived from their Unicode names.

Some characters are context-dependent: an Indic vowel sign or a small kana replaces the preceding
vowel. Their transliterations contain markers, which regex rules then resolve over the whole text.
"""

import re
import unicodedata
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    explode,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

from lauter.functions.columns import ColumnOrName, as_column
from lauter.functions.text import fold_accents, is_ascii

_TO_LATIN = "NFKC; Any-Latin"
_TO_ASCII = "Latin-ASCII"

# Scholarly romanisation uses diacritics for these sounds. Digraphs keep Ж distinct from З in ASCII.
_DIGRAPHS = {"ž": "zh", "č": "ch", "š": "sh", "ŝ": "shch", "û": "iu", "â": "ia"}
_DIGRAPH_TABLE = str.maketrans(
    _DIGRAPHS
    | {letter.upper(): digraph.title() for letter, digraph in _DIGRAPHS.items()}
)

# Sinhala vowel signs are mapped explicitly because their Unicode names describe only their shapes.
_SINHALA_VOWELS = {
    "ා": "a",
    "ැ": "ae",
    "ෑ": "ae",
    "ි": "i",
    "ී": "i",
    "ු": "u",
    "ූ": "u",
    "ෘ": "ru",
    "ෙ": "e",
    "ේ": "e",
    "ෛ": "ai",
    "ො": "o",
    "ෝ": "o",
    "ෞ": "au",
    "ෟ": "lu",
    "ෲ": "ru",
    "ෳ": "lu",
}
_VIRAMA_CLASS = 9

# Private-use markers: a prefix for a replaceable vowel, a prefix for its replacement, and
# delimiters for a silent letter's placeholder, which is kept only if the word would be empty.
_MARKS = _YIELDS, _TAKES_OVER, _SILENT, _SILENT_END = "\ue000\ue001\ue002\ue003"
_SILENT_RUN = f"(?:{_SILENT}[^{_SILENT_END}]*+{_SILENT_END})++"

# Expand iteration marks, move Thai and Lao leading vowels after their consonant to match the
# pronunciation, and split Chinese characters into separate words.
_PRE_TRANSLITERATION_RULES = {
    r"(\p{Lo})[々ゝヽ]": "$1$1",
    r"([เ-ไເ-ໄ])(\p{Lo})": "$2$1",
    r"(?<=\p{IsHan})(?=[\p{L}\p{N}])|(?<=[\p{L}\p{N}])(?=\p{IsHan})": " ",
}
_POST_TRANSLITERATION_RULES = {
    f"(?<=sh|ch|j){_YIELDS}i{_TAKES_OVER}y|{_YIELDS}[aeiou]{_TAKES_OVER}": "",
    f"{_SILENT}tsu{_SILENT_END}(?=([bcdfghjkprstz]))": "$1",
    f"(?<=[A-Za-z]){_SILENT_RUN}|{_SILENT_RUN}(?=[A-Za-z])|[{_MARKS}]": "",
}

_PRIVATE_USE_START = 0xE000


@dataclass(frozen=True)
class Transliterator:
    """A column function that transliterates text to ASCII: ``Пивоварня`` → ``Pivovarnia``.

    Output for Latin text matches ``fold_accents``. Each Chinese character becomes a separate word.
    Alphabetic words are never dropped, but symbols with no transliteration, such as emoji, are.
    """

    spellings: dict[str, str]

    @classmethod
    def for_characters(
        cls, spark: SparkSession, characters: Iterable[str]
    ) -> "Transliterator":
        """Build a transliterator for the given characters and their NFD base characters."""
        forms = (
            form
            for ch in characters
            for form in (ch, unicodedata.normalize("NFD", ch)[0])
        )
        alphabet = sorted({form for form in forms if not form.isascii()})
        icu = spark._jvm.com.ibm.icu.text.Transliterator
        latin_text = icu.getInstance(_TO_LATIN).transliterate("\n".join(alphabet))
        ascii_text = icu.getInstance(_TO_ASCII).transliterate(
            latin_text.translate(_DIGRAPH_TABLE)
        )
        icu_results = ascii_text.encode("ascii", "ignore").decode().split("\n")
        return cls(dict(zip(alphabet, map(_transliterate_char, alphabet, icu_results))))

    @classmethod
    def for_table(cls, df: DataFrame, columns: Sequence[str]) -> "Transliterator":
        """Build a transliterator for every character in ``columns``, using a single scan."""
        text = concat_ws("", *columns)
        chars_df = (
            df.filter(~is_ascii(text))
            .select(explode(regexp_extract_all(text, lit(r"\P{ASCII}"), 0)))
            .distinct()
        )
        return cls.for_characters(
            df.sparkSession, (row[0] for row in chars_df.collect())
        )

    def __call__(self, text: ColumnOrName) -> Column:
        # Spark searches map literals linearly, but translate() uses a hash lookup. Each character
        # is therefore first translated to a placeholder whose code point encodes its array index.
        placeholders = "".join(
            chr(_PRIVATE_USE_START + i) for i in range(len(self.spellings))
        )
        lookup = split(lit("\n".join(self.spellings.values())), "\n")
        preprocessed = _apply_replacements(
            fold_accents(text), _PRE_TRANSLITERATION_RULES
        )

        def map_char(character: Column) -> Column:
            key = translate(character, "".join(self.spellings), placeholders)
            mapped = when(
                key != character, get(lookup, F.ascii(key) - _PRIVATE_USE_START)
            )
            return when(is_ascii(character), character).otherwise(mapped)

        transliterated = array_join(transform(split(preprocessed, ""), map_char), "")
        return when(is_ascii(text), as_column(text)).otherwise(
            _apply_replacements(transliterated, _POST_TRANSLITERATION_RULES)
        )


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for pattern, replacement in replacements.items():
        text = regexp_replace(text, pattern, replacement)
    return text


def _transliterate_char(character: str, proposal: str) -> str:
    """Transliterate a character and add markers, given ICU's context-free output ``proposal``."""
    name = unicodedata.name(character, "")
    category = unicodedata.category(character)
    romanized = re.sub("[^A-Za-z ]", "", proposal).strip()
    if category == "Nd":
        return str(unicodedata.digit(character))
    if category[0] not in "LM":
        return proposal
    if unicodedata.combining(character) == _VIRAMA_CLASS:
        return _TAKES_OVER
    if "VOWEL SIGN" in name:
        return _TAKES_OVER + (
            _SINHALA_VOWELS.get(character) or _sound_from_unicode_name(character)
        )
    if re.search("SUBJOINED LETTER|CONSONANT SIGN", name):
        return _TAKES_OVER + _mark_replaceable_vowel(
            _sound_from_unicode_name(character)
        )
    if category[0] == "M":
        if re.search("ANUSVARA|BINDU|BINDI|TIPPI|NIKAHIT|NIGGAHITA", name):
            return "m"
        return "h" if "VISARGA" in name else romanized
    if re.search("ANA LETTER SMALL TU", name):
        return f"{_SILENT}tsu{_SILENT_END}"
    if re.search("ANA LETTER SMALL [YW]?[AEIOU]$", name):
        return _TAKES_OVER + _sound_from_unicode_name(character)
    if not romanized and (category == "Lm" or name.endswith("SIGN")):
        return _SILENT + _sound_from_unicode_name(character) + _SILENT_END
    return _mark_replaceable_vowel(romanized or _sound_from_unicode_name(character))


def _sound_from_unicode_name(character: str) -> str:
    """Romanise using the shortest word of the Unicode letter name: KHMER LETTER KA gives ``ka``."""
    name = unicodedata.name(character, "").removesuffix("YANNA")
    letter_name = re.split("LETTER|SYLLABLE|SYLLABICS|CHARACTER|VOWEL|SIGN ", name)[-1]
    words = [] if "IDEOGRAPH-" in name else re.findall("[A-Z][A-Z0-9]*", letter_name)
    if not words:
        return f"u{ord(character):x}"
    romanized = re.sub(r"([a-z])\1", r"\1", min(words, key=len).lower())
    return romanized.title() if character.isupper() else romanized


def _mark_replaceable_vowel(romanized: str) -> str:
    return re.sub("(?<=[^aeiou])(?=[aeiou]$)", _YIELDS, romanized)
