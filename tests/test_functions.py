"""Example- and property-based tests for column functions. The corrupted text is synthetic."""

import datetime
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pubworks.functions import (
    dates,
    encoding,
    identifiers,
    keywords,
    markup,
    names,
    text,
    titles,
)
from tests import plain
from tests.building import apply_column_function, make_df

EXAMPLES = {
    text.trim: {"\t a b\xa0\u3000\n": "a b", " ": "", "\u200ba": "\u200ba", None: None},
    text.is_blank: {None: True, "": True, "\xa0\n": True, " a ": False},
    text.word_count: {None: 0, "": 0, " a\xa0b\nc ": 3},
    text.fold: {
        " Été -- 2,4-D_x! ": "été 2 4 d x",
        "a  b 1": "a b 1",
        "?": "",
        None: None,
    },
    text.content_words: {
        "The CAFÉ, a café in 2020": ["café", "café", "2020"],
        "of a": [],
    },
    titles.repair_title: {
        "TNF-Œ± levels...": "TNF-α levels",
        "cafÃ© â€œxâ€™ ðŸ˜€": "café \"x' 😀",
        "ÃƒÂ©": "Ã©",
        "í\xa0€ à€€ Ã": "í\xa0€ à€€ Ã",
        "‚Äúa‚Äù‚Äìb ‘c’": "\"a\"-b 'c'",
        "end. ": "end. ",
        "end.\n": "end.\n",
        None: None,
    },
    titles.fix_punctuation: {
        "m<sup>2</sup> 1<sup>st</sup> it‚Äôs": "m2 1<sup>st</sup> it’s"
    },
    titles.strip_leading_symbols: {"© été 2020": "été 2020", "_a": "_a", "©": ""},
    titles.series_name: {" Notes : 1: b": "notes", "Notes": "notes", ": x": ""},
    names.clean_name: {
        "josé  a lee, MD": "Jose A. Lee",
        "jose\u0301\xa0a lee": "Jose A. Lee",
        "jose a o'neil-smith": "Jose A O'Neil-Smith",
        "ann b c lee": "Ann B C. Lee",
        "Søren McKay , MD": "Sren Mckay ",
        "ﬁn 2b lee": "Fin 2B Lee",
        None: None,
    },
    names.short_name: {
        "Ann B. Lee": "Ann Lee",
        "Ann Lee Jr.": "Ann Jr.",
        " A  B": " A  B",
        "": "",
    },
    names.citation_name: {
        "Ann Beth Lee, MD": "Lee AB",
        "Lee": "Lee ",
        " , MD": None,
        None: None,
    },
    names.capitalize_words: {
        " MARY-JO  ANN O'NEIL": "Mary-jo Ann O'neil",
        " ": "",
        None: None,
    },
    names.person_key: {" Ann\nB. LÉE , MD": "ann lée", "Lee": "lee", ", MD": None},
    identifiers.doi_key: {
        "doi:10.12/Ab\xa0c": "10.12/ab",
        "10.1/": None,
        "10./a": None,
    },
    identifiers.without_float_suffix: {"5719.0": "5719", "1.02.0": "12", None: None},
    identifiers.record_id: {"ID:12:x": "12", "ID:": None, "12": None, None: None},
    dates.parse_year: {
        "2021": 2021,
        "2021.0": 2021,
        **dict.fromkeys(["0000", "2021\n", "2021 x"]),
    },
    dates.parse_date: {
        "2020-02-29": datetime.date(2020, 2, 29),
        "3/9/2021": datetime.date(2021, 3, 9),
        "1949": datetime.date(1949, 1, 1),
        **dict.fromkeys(
            ["2021-02-29", "2021-3-9", "0000", " 2021", "13/1/2021", "soon", None]
        ),
    },
    keywords.split_keywords: {
        "Herbicides, 2,4-D, , Soil": ["Herbicides", "2,4-D", "Soil"],
        "1,2,3-triazole": ["2,3-triazole"],
        "Aged, 79, 80,": ["Aged", "80"],
        "a; b": ["a; b"],
        None: None,
    },
    keywords.keyword_set: {"Ear, EAR, NA, !Error, None": ["ear", "none"], None: []},
    keywords.semicolon_list: {"['Asthma', \"Child's\"]": 'Asthma; "Childs"'},
    keywords.annotator_terms: {
        "-- MeSH Terms --\r\n Humans\n\nMale -- End": ["Humans", "Male"],
        "-- MeSH Terms --\nHumans": [],
        "no block": [],
    },
    encoding.cp1252_as_latin1: {"€ é α 😀 \x80": "\x80 é ? ? ?"},
    encoding.latin1_as_cp1252: {"\x80\x93\x9a é": "€“š é"},
    markup.element_text: {
        '<a title="a>b"> Jos&eacute; </a>&nbsp;<i>, M&#68; &amp;lt;</i>': "José, MD &lt;",
        "a < b": "a < b",
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_examples(spark, function):
    examples = EXAMPLES[function]
    assert (
        dict(zip(examples, apply_column_function(spark, function, list(examples))))
        == examples
    )


def test_subtitles_are_appended_unless_empty(spark):
    pairs = [
        (" Sleep ", " A Review"),
        ("Sleep", " NaN"),
        ("Sleep", " "),
        (" ", None),
        (None, "x"),
    ]
    full_title = titles.title_with_subtitle(F.col("title"), F.col("subtitle"))
    actual = (
        make_df(spark, "title string, subtitle string", pairs)
        .select(full_title)
        .collect()
    )
    assert [row[0] for row in actual] == ["Sleep: A Review", "Sleep", "Sleep", "", None]


def test_hash_texts_distinguishes_column_boundaries(spark):
    pairs = [("ab", "c"), ("a", "bc"), ("abc", ""), ("abc", None)]
    hashes_df = make_df(spark, "a string, b string", pairs).select(
        text.hash_texts(F.col("a"), F.col("b"))
    )
    first, second, empty, null = hashes_df.collect()
    assert len({first, second, empty}) == 3 and empty == null


def test_split_keywords_accepts_extra_separators(spark):
    actual = apply_column_function(
        spark, lambda col: keywords.split_keywords(col, ";|"), ["a; b|c, d"]
    )
    assert actual == [["a", "b", "c", "d"]]


def test_split_keywords_handles_very_long_strings(spark):
    long_text = "1," * 50_000 + " " * 50_000 + "x" + " " * 50_000 + "y"
    assert apply_column_function(spark, keywords.split_keywords, [long_text]) == [
        plain.split_keywords(long_text)
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("12a٣ ,\n\xa0", max_size=14), min_size=60, max_size=60))
def test_split_keywords_matches_python_reference(spark, inputs):
    assert apply_column_function(spark, keywords.split_keywords, inputs) == list(
        map(plain.split_keywords, inputs)
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8"), max_size=4), min_size=60, max_size=60
    )
)
def test_repairs_cp1252_mojibake(spark, originals):
    decodable = [
        t for t in originals if not re.search(rb"[\x81\x8d\x8f\x90\x9d]", t.encode())
    ]
    mojibake = [original.encode().decode("cp1252") for original in decodable]
    assert (
        apply_column_function(spark, encoding.repair_cp1252_misreading, mojibake)
        == decodable
    )
