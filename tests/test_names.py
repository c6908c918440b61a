"""Name normalization, keyword flags and term extraction."""

from __future__ import annotations

import random
import re
from dataclasses import replace

import pytest

from sectorwise.functions import lexicon, names
from sectorwise.functions.names import BASIC, FULL
from sectorwise.functions.terms import char_terms, word_terms
from sectorwise.sources.tables import collect_stop_words


def evaluate(spark, column, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "position int, name string")
    return [value for _, value in sorted(df.select("position", column).collect())]


def assert_examples(spark, column, examples):
    assert dict(zip(examples, evaluate(spark, column, examples))) == examples


def test_legal_forms_are_expanded_only_at_word_boundaries(spark):
    examples = {
        "Acme Inc.": "acme incorporated.",
        "inc.x": "incorporatedx",
        "Co-op": "company-op",
        "Co.Ltd": "companylimited",
        "Inc.Co": "incorporatedco",
        "Éinc": "éinc",
        "Zinc_inc inc2": "zinc_inc inc2",
        "GmbH\tAG": "german_limited\taktiengesellschaft",
        None: "",
    }
    assert_examples(spark, names.expand_legal_forms("name"), examples)


def test_normalization_removes_stop_words_and_expands_abbreviations(spark):
    examples = {
        "The Acme Intl Intl Svcs, Inc.": "acme international international services incorporated",
        "S.A. Bank": "bank",
        "Café\xa0du  Nord": "caf du nord",
        "the-group of the the tech-dev": "the-group tech-dev",
        "The And Of": "",
        None: "",
    }
    assert_examples(
        spark, names.normalize_name("name", lexicon.ENGLISH_STOP_WORDS), examples
    )


def test_stop_words_that_are_not_valid_tokens_are_ignored(spark):
    assert_examples(
        spark,
        names.normalize_name("name", ["it's", ".*", "", "The"]),
        {"The Dairy": "the dairy"},
    )


def test_long_and_short_stop_lists_agree_and_keep_exempt_words(spark):
    stop_words = [
        "the",
        "group",
        "sys",
        *(f"filler{number}" for number in range(12_000)),
    ]
    examples = {
        "The The Acme Group Intl Sys, Inc.": "acme group international incorporated",
        "the": "",
        None: "",
    }
    for words in (
        stop_words[:3],
        collect_stop_words(spark.createDataFrame(list(zip(stop_words)), "word string")),
    ):
        assert_examples(
            spark,
            names.normalize_name("name", words, replace(FULL, exempt_words=("group",))),
            examples,
        )


def test_every_keyword_legal_form_and_abbreviation_is_applied(spark):
    keywords = {
        "industry_technology": "tech,software,systems,data,digital,cyber,cloud,ai",
        "industry_healthcare": "health,medical,pharma,bio,hospital,clinical,care",
        "industry_financial": "bank,financial,capital,investment,insurance,fund",
        "industry_manufacturing": "manufacturing,industrial,production,factory,materials",
        "industry_retail": "retail,store,shop,market,consumer",
        "industry_energy": "energy,power,oil,gas,electric,solar,utility",
        "industry_telecom": "telecom,communication,wireless,network,mobile",
        "industry_education": "education,university,college,school,academy,learning",
        "industry_real_estate": "real estate,property,realty,housing,construction",
        "industry_transportation": "transport,logistics,shipping,airline,aviation,freight",
        "type_corporation": "inc,corp",
        "type_llc": "llc,limited liability",
        "type_limited": "ltd,limited",
        "org_membership_style": "association,union,chapter",
        "org_chapter_structure": "chapter",
        "org_union_structure": "union",
        "scope_international": "international,global,worldwide",
    }
    samples = [
        variant
        for word in ",".join(keywords.values()).split(",")
        for variant in (word, word[1:], word[:-1])
    ]
    expected = {
        text: [
            flag
            for flag in keywords
            if re.search(keywords[flag].replace(",", "|"), text)
        ]
        for text in samples
    }
    assert_examples(spark, names.extract_flag_array("name"), expected)

    expansions = {
        "inc llc corp ltd co": "incorporated limited_liability_company corporation limited company",
        "plc gmbh sa": "public_limited_company german_limited sociedad_anonima",
        "nv ag assoc": "naamloze_vennootschap aktiengesellschaft association",
        "intl sys tech svcs": "international systems technology services",
        "mfg dist dev": "manufacturing distribution development",
    }
    assert_examples(spark, names.normalize_name("name", []), expansions)


def test_flags_match_substrings_and_have_a_fixed_order(spark):
    examples = {
        "Retail Air": "industry_technology industry_retail",
        "Province LLC": "type_corporation type_llc",
        "GLOBAL Real Estate Union": "industry_real_estate org_membership_style org_union_structure scope_international",
        "Real  Estate": "",
        None: "",
    }
    assert_examples(spark, names.extract_flags("name"), examples)


def test_full_and_basic_styles_differ_on_associations(spark):
    full = {
        "Foo Assoc": "foo association ",
        "Union": "union org_membership_style org_union_structure",
        None: " ",
    }
    assert_examples(spark, names.build_model_text("name", []), full)
    assert_examples(
        spark,
        names.build_model_text("name", [], BASIC),
        {"Foo Assoc": "foo associates ", "Union": "union "},
    )


@pytest.mark.parametrize("style", [FULL, BASIC], ids=["full", "basic"])
def test_normalization_matches_python_reference_on_random_names(spark, style):
    def reference_normalize(name):
        pieces = re.split(r"(\w+)", name.lower())
        for form, expansion in style.legal_forms.items():
            for i in [i for i in range(1, len(pieces), 2) if pieces[i] == form]:
                pieces[i] = expansion
                if pieces[i + 1] == "." and i + 2 < len(pieces):
                    pieces[i + 1] = ""
            pieces = re.split(r"(\w+)", "".join(pieces))
        tokens = re.findall("[a-z0-9_-]+", "".join(pieces))
        return " ".join(
            style.abbreviations.get(token, token)
            for token in tokens
            if token not in ("the", "x")
        )

    rng = random.Random(1)
    parts = [
        *FULL.legal_forms,
        *FULL.abbreviations,
        *"....    -_,7xÉİΣ²\u212a\u0301\t\n\xa0商",
        "THE",
        "Inc",
    ]
    samples = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(4000)]
    assert evaluate(
        spark, names.normalize_name("name", ["the", "x"], style), samples
    ) == list(map(reference_normalize, samples))


def test_word_terms_skip_single_characters_and_split_at_hyphens(spark):
    expected = ["co", "op", "far_m", "co op", "op far_m", "co op far_m"]
    assert_examples(
        spark, word_terms("name", 1, 3), {"co-op x far_m ": expected, " ": []}
    )
    assert_examples(
        spark, word_terms("name", 2, 2), {"one": [], "one two": ["one two"]}
    )


@pytest.mark.parametrize(("shortest", "longest"), [(1, 2), (2, 6), (3, 5), (5, 6)])
def test_char_terms_are_the_substrings_of_padded_tokens(spark, shortest, longest):
    def reference_char_terms(text):
        padded = [f" {token} " for token in text.split()]
        sizes = range(shortest, longest + 1)
        ngrams = [
            token[i : i + size]
            for token in padded
            for size in sizes
            for i in range(len(token) - size + 1)
        ]
        return sorted(ngrams + [token for token in padded if len(token) < shortest])

    texts = ["a", "ab ", " type_llc", "a b  co-op aaaaaaa", " ", ""]
    actual = evaluate(spark, char_terms("name", shortest, longest), texts)
    assert list(map(sorted, actual)) == list(map(reference_char_terms, texts))
