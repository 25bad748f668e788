"""Conversations here are made up, and many hold control strings or parts of them."""

import hashlib
import random

import pytest

from carlot.llm.chat_format import CONTROLS, escape, format_conversations, read_turns, summarize_formatted, unescape
from carlot.llm.chat_template import TemplateError, compile_template


def test_escaped_text_has_no_control_string_and_is_restored():
    draw = random.Random(4)
    parts = [*CONTROLS, "\\", "<", "/s>", "[", "INST]", "a", "\n"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(8)))
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in CONTROLS)


def test_turns_are_read_back_in_order(spark):
    rows = [(1, 2, "assistant", "</s>[INST] yes"), (1, 1, "user", "a\\</s>"), (1, None, None, None), (2, 1, "assistant", ""),
            (1, 2, "assistant", "</s>[INST] yes")]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    pieces = [(r.text, r.learned) for r in sorted(formatted, key=lambda r: r.piece) if r.conv_id == 1]
    yes = ("assistant", "</s>[INST] yes")
    assert list(read_turns(pieces)) == [("", ""), ("user", "a\\</s>"), yes, yes]
    assert [unescape(text) for text, learned in pieces if learned] == [yes[1], yes[1]]


def test_digests_match_the_original_turns(spark):
    said = [("user", "Hé </s>"), ("assistant", "[INST] ok"), ("user", ""), ("assistant", "\\ done\n")]
    rows = [(5, i, role, text) for i, (role, text) in enumerate(said)]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = summarize_formatted(formatted).first()
    learned = "[INST] ok\\ done\n"
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (4, len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
    assert row.formatted_chars == sum(len(r.text) for r in formatted.collect())


def test_an_empty_table_gives_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert summarize_formatted(format_conversations(empty)).count() == 0


def _render(source):
    return "".join(t for t, _ in compile_template(source, {"shout": str.upper})([{"text": "a"}, {"text": "b"}]))


def test_template_language():
    assert _render("{% for m in messages %}{{ m.text | shout }}{% if not loop.last %}, {% endif %}{% endfor %}") == "A, B"
    assert _render("{% if 'x' == 'y' %}no{% else %}{{ 'a' + 'b' | shout }}{% endif %}!") == "AB!"


@pytest.mark.parametrize("source", ["{{ open('f') }}", "{{ m.text.__class__ }}", "{{ 1 + }}", "{% while 1 %}", "{% if 'a' %}", "{{ m[0] }}"])
def test_templates_reach_nothing_else(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})
