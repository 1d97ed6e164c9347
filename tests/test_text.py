"""Tests for tokenization, stemming and the topic filter."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stancetide.functions.porter import get_stem_prefix, porter_stem
from stancetide.functions.text import content_tokens, stems, tokenize
from stancetide.operators.topic import TopicFilter
from tests.comparing import collect_sorted_rows

# Example words from Porter's paper, with expected stems derived by hand through all five steps.
STEMS = """
caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre plastered:plaster
bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop
tanned:tan falling:fall hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky
relational:relat conditional:condit rational:ration valency:valenc digitizer:digit
conformably:conform radically:radic differently:differ vilely:vile analogously:analog
vietnamization:vietnam predication:predic operator:oper feudalism:feudal decisiveness:decis
hopefulness:hope callousness:callous formality:formal sensitivity:sensit sensibility:sensibl
triplicate:triplic formative:form formalize:formal electricity:electr goodness:good revival:reviv
allowance:allow inference:infer airliner:airlin gyroscopic:gyroscop adjustable:adjust
defensible:defens irritant:irrit replacement:replac adjustment:adjust dependent:depend
adoption:adopt communism:commun activate:activ homologous:homolog effective:effect
bowdlerize:bowdler probate:probat rate:rate cease:ceas controlling:control roll:roll
generalizations:gener oscillators:oscil
"""

_SUFFIXES = (
    "s es ies ed ing y bility ation ational izer iveness ence ally ness ful e l".split()
)


def test_porter_stem_matches_published_algorithm():
    expected = dict(pair.split(":") for pair in STEMS.split())
    assert {word: porter_stem(word) for word in expected} == expected


@pytest.mark.parametrize(
    ("word", "stem"),
    [
        ("is", "is"),
        ("possibly", "possibli"),
        ("analogy", "analogi"),
        ("opinion", "opinion"),
    ],
)
def test_porter_stem_omits_later_extensions_and_preserves_short_words(word, stem):
    assert porter_stem(word) == stem


@settings(max_examples=2000, database=None, deadline=None)
@given(
    root=st.text("abeilsty-é", min_size=1, max_size=5),
    suffixes=st.lists(st.sampled_from(_SUFFIXES), max_size=3),
)
def test_every_word_starts_with_its_stem_prefix(root, suffixes):
    word = root + "".join(suffixes)
    assert word.startswith(get_stem_prefix(porter_stem(word)))


def make_text_df(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "number int, text string")


def test_tokenize_extracts_alphanumeric_runs_joined_by_single_hyphens(spark):
    text_df = make_text_df(
        spark, "Velmar's Tor-Quessa a--b -9-5- x_y CAFÉ cafe\u0301s 石渠🙂", None, " \n"
    )
    assert collect_sorted_rows(text_df.select("number", tokenize("text"))) == [
        (0, "velmar s tor-quessa a b 9-5 x y café cafe s 石渠".split()),
        (1, []),
        (2, []),
    ]


def test_tokenize_handles_very_long_tokens(spark):
    token = "-".join(["ab"] * 100_000)
    assert collect_sorted_rows(make_text_df(spark, token).select(tokenize("text"))) == [
        ([token],)
    ]


def test_stop_words_are_removed_before_stemming_and_duplicates_are_kept(spark):
    stems_col = stems(content_tokens("text", ["THE", "vote"]))
    assert collect_sorted_rows(
        make_text_df(spark, "The vote, the votes, the votes").select(stems_col)
    ) == [(["vote", "vote"],)]


def test_large_batch_is_stemmed_in_bounded_chunks():
    chunks = list(stems.func(iter([pa.array([["votes"] * 2000, None, []] * 300)])))
    assert max(len(chunk.flatten()) for chunk in chunks) < 300_000
    assert pa.concat_arrays(chunks).to_pylist() == [["vote"] * 2000, None, []] * 300


@pytest.mark.parametrize(
    ("stem_keywords", "passing"), [(True, [0, 1, 2, 3]), (False, [0, 1, 2])]
)
def test_topic_filter_matches_whole_tokens_by_stem(spark, stem_keywords, passing):
    topic_filter = TopicFilter(
        ["Velmar", "oristane", "tor-quessa", "c++(", "own"], ["own"], stem_keywords
    )
    text_df = make_text_df(
        spark,
        "News from VELMAR.",
        "filler " * 5000 + "velmaring",
        "Visiting Tor-Quessa",
        "Oristane today",
        "anti-Velmar Velmarton Vélmar own c++(",
        None,
    )
    on_topic_df = topic_filter.apply(text_df, "text").filter("on_topic")
    assert collect_sorted_rows(on_topic_df.select("number")) == [
        (number,) for number in passing
    ]


def test_topic_filter_without_keywords_matches_nothing(spark):
    result_df = TopicFilter([], []).apply(make_text_df(spark, "anything"), "text")
    assert collect_sorted_rows(result_df.select("keywords", "on_topic")) == [
        ([], False)
    ]
