"""Replies that quote only a part of a message."""

from meterstream.llm import chat_quotes


def test_parts_of_messages_link(spark):
    """Invented mails."""
    mails = [
        (1, "Hello,\nthe boat leaves at nine.\n\nWho brings\nthe bread?\nThanks"),
        (2, "Hello,\nanother matter.\nThanks"),
        (3, "> the boat leaves at nine.\nToo early.\n> Who brings the bread?\nI do."),
        (4, "> Hello,\n> another matter.\nWhich one?"),
        (5, "> Too early.\nNo."),
        (6, "> A letter that is not here.\n> Thanks\nWell."),
        (7, "Thanks"),
        (8, "Bye\nThanks"),
        (9, "> Thanks\nWelcome."),
    ]
    got = chat_quotes.link_quotes(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r.message_id: r.parent for r in got} == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: None, 7: None, 8: None, 9: 7}
