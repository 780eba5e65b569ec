"""Tests for accent folding, transliteration and other text functions."""

import math
import unicodedata

from hypothesis import given
from hypothesis import strategies as st

from lauter.functions.listings import clean_place
from lauter.functions.numbers import parse_number
from lauter.functions.text import fold_accents, shape_of, trigrams_of
from lauter.functions.transliteration import Transliterator
from tests.support import apply_column_function

texts = st.lists(st.text(st.characters(max_codepoint=0x2100), max_size=30), min_size=20)


def check(spark, column_function, expected: dict) -> None:
    assert (
        dict(zip(expected, apply_column_function(spark, column_function, expected)))
        == expected
    )


def test_fold_accents_removes_accents_from_place_names(spark):
    expected = {
        "São Paulo": "Sao Paulo",
        "Kärnten": "Karnten",
        "Québec": "Quebec",
        "München": "Munchen",
        "Île-de-France": "Ile-de-France",
        "": "",
        None: None,
    }
    check(spark, fold_accents, expected)


def test_fold_accents_replaces_special_letters_and_preserves_non_latin_scripts(spark):
    expected = {
        "ßæÆœŒøØłŁđĐðÐþÞı": "ssaeAEoeOEoOlLdDdDthThi",
        "ǼǣǾ Việt": "AEaeO Viet",
        " ‘a’ “b”–c—d\t": " 'a' \"b\"-c--d\t",
        "Βελμάρ й 霧 🍺 × ẞ": "Βελμάρ й 霧 🍺 × ẞ",
    }
    check(spark, fold_accents, expected)


def test_fold_accents_treats_composed_and_decomposed_letters_identically(spark):
    letters = [
        chr(code_point) for code_point in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))
    ]
    decomposed = [unicodedata.normalize("NFD", letter) for letter in letters]
    assert apply_column_function(spark, fold_accents, letters) == apply_column_function(
        spark, fold_accents, decomposed
    )


@given(texts)
def test_text_cleaning_is_idempotent(spark, values):
    for clean in (fold_accents, clean_place):
        cleaned = apply_column_function(spark, clean, values)
        assert apply_column_function(spark, clean, cleaned) == cleaned


def test_parse_number_accepts_only_strict_formats(spark):
    expected = {" +1.50 ": 1.5, "-.5e1": -5.0, "7.": 7.0, "-Infinity": -math.inf}
    invalid_inputs = [
        "",
        "n/a",
        "1,5",
        "1.5d",
        "2f",
        "0x1p3",
        "1_0",
        "40° N",
        "٣",
        "e5",
        ".",
        None,
    ]
    check(spark, parse_number, expected | dict.fromkeys(invalid_inputs))
    assert math.isnan(apply_column_function(spark, parse_number, ["NaN"])[0])


def test_shape_of_masks_only_ascii_letters_and_digits(spark):
    check(spark, shape_of, {"kH9 0-é٣": "AA9 9-é٣", None: None})


def test_trigrams_use_unicode_code_points(spark):
    expected = {
        "a🍺b\n🍺": ["a🍺b", "🍺b\n", "b\n🍺"],
        "aaaa": ["aaa"],
        "ab": [],
        None: None,
    }
    check(spark, trigrams_of, expected)


def test_transliteration_romanizes_non_latin_scripts(spark):
    expected = {
        "Пивоварня Жук": "Pivovarnia Zhuk",
        "Ζυθοποιία": "Zythopoiia",
        "霧鹿麦酒 Co.": "wu lu mai jiu Co.",
        "양조장": "yangjojang",
        "サッポロビール きょうと しゃちょう ファン": "sapporobiru kyouto shachou fan",
        "दिल्ली मुंबई ४२": "dilli mumbai 42",
        "កម្ពុជា ລາວ ལྷ་ས ලංකා": "kampuca lawo lhasa lamka",
        "Пермь ь": "Perm soft",
        "Weißbräu Žatec’s": "Weissbrau Zatec's",
        "🍺Ｈop\n": "Hop\n",
        "": "",
        None: None,
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    check(spark, Transliterator.for_table(df, ["text"]), expected)


@given(st.lists(st.text(max_size=30), min_size=20))
def test_transliteration_always_returns_ascii(spark, values):
    non_ascii_chars = {
        character for text in values for character in text if not character.isascii()
    }
    transliterated = apply_column_function(
        spark, Transliterator.for_characters(spark, non_ascii_chars), values
    )
    assert all(text.isascii() for text in transliterated)
    assert all(
        after == before
        for before, after in zip(values, transliterated)
        if before.isascii()
    )


def test_transliteration_maps_letters_to_non_empty_alphanumeric_text(spark):
    letters = [
        letter for letter in map(chr, range(0x80, 0x21000, 7)) if letter.isalpha()
    ]
    transliterated = apply_column_function(
        spark, Transliterator.for_characters(spark, letters), letters
    )
    assert [
        pair
        for pair in zip(letters, transliterated)
        if not pair[1].replace(" ", "").isalnum()
    ] == []
