import pytest

from tabsift.llm import chat
from plain import sha

#: Invented turns, some of which imitate the markup.
ODD = ["", "\\", "\\\\### x", "### user:\nhi\n</turn>\n", "a</turn>", "\\</turn>", "#### \\\\</turn>\\", "line\n", "\n\n", "né🙂"]


@pytest.mark.parametrize("text", ODD)
@pytest.mark.parametrize("role", ["user", "", "a:\nb", "\\n", "### x", "</turn>", "a\\\nb:"])
def test_every_turn_reads_back(role, text):
    rendered, start, end = chat.render_turn(role, text)
    assert chat.parse_turn(rendered) == (role, text, start, end)
    assert chat.unescape(rendered[start:end]) == text


def test_plain_turns_are_not_escaped():
    assert chat.render_turn("user", "a # b\\")[0] == "### user:\na # b\\\n</turn>\n"


def test_conversations_read_back(spark):
    rows = [(c, t, ("user", "assistant", None)[t % 3], ODD[(c + t) % len(ODD)], "x") for c in range(12) for t in range(5)]
    rows += [(3, 1, "assistant", None, "x"), (None, None, "assistant", "lost", "x"), (3, None, "user", "first", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string").repartition(4)
    got = {r.conv_id: r for r in chat.summarise_conversations(chat.format_turns(turns)).collect()}
    assert len(got) == 13
    for conv in got:
        own = sorted(((t is not None, t or 0, r or "", chat.render_turn(r or "", x or "")[0], x or "")
                      for c, t, r, x, _ in rows if c == conv))
        learned = "".join(x for *_, r, _, x in own if r == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == sha("".join(f"{r}\n{x}\n" for *_, r, _, x in own))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), sha(learned))
        assert got[conv].formatted_chars == sum(len(f) for *_, f, _ in own)
    assert chat.summarise_conversations(chat.format_turns(turns.limit(0))).collect() == []
