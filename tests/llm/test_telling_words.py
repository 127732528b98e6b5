"""The words that decide which passages the licence scan looks at."""

from itertools import combinations

from rosterloom.llm.license_scan import telling_words


def test_every_close_passage_holds_a_telling_word():
    templates = [["licensed under", "under cc", "cc by", "by 4.0"], ["released under", "under the", "the mit", "mit license"],
                 ["a b"], []]
    chosen = set(telling_words(templates, 0.8))
    for grams in templates:
        for size in range(1, len(grams) + 1):
            if 2 * size / (size + len(grams)) >= 0.8:  # the best score that so many shared bigrams allow
                for shared in combinations(grams, size):
                    assert chosen & set(" ".join(shared).split())


def test_no_templates_need_no_words():
    assert telling_words([], 0.8) == []
