"""Quotes of quotes tell apart messages that say the same."""

from meterstream.llm import chat_quotes


def parents(spark, mails):
    got = chat_quotes.link_quotes(spark.createDataFrame(mails, "message_id long, text string")).collect()
    return {r.message_id: r.parent for r in got}, {r.message_id: r.conversation for r in got}


def test_deeper_quotes_choose_the_author(spark):
    """Invented mails of three threads with the same answers."""
    mails = [
        (1, "Is the harbour open?"),
        (2, "Is the bridge open?"),
        (3, "> Is the harbour open?\nYes"),
        (4, "> Is the bridge open?\nYes"),
        (5, "> > Is the harbour open?\n> Yes\nSure?"),
        (6, "> > Is the bridge open?\n> Yes\nSure?"),
        (7, "> > > Is the harbour open?\n> > Yes\n> Sure?\nQuite."),
        (8, "> Yes\nThanks"),
        (9, "Then go.\n> Quite.\n> > Sure?"),
        (10, "Go where?\n> Then go.\n> > Quite."),
    ]
    parent, conversation = parents(spark, mails)
    assert parent == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: 4, 7: 5, 8: 4, 9: 7, 10: 9}
    assert conversation == {1: 1, 2: 2, 3: 1, 4: 2, 5: 1, 6: 2, 7: 1, 8: 2, 9: 1, 10: 1}


def test_chains_are_those_of_the_quoted_message():
    """A quote of a whole message has the message's chains, one level deeper; chains match those built one by one."""
    own = [(3, 5), (2, 6), (4, 7), (1, 8), (0, 9), (1, 10), (0, 11)]
    quoted = [(level + 1, text) for level, text in own]
    assert list(chat_quotes.quote_chains([*quoted, (0, 12)]))[: len(list(chat_quotes.quote_chains(own)))] == [(level + 1, n, text) for level, n, text in chat_quotes.quote_chains(own)]

    def lengths(at):
        n = 1
        while (before := next((i for i in range(at - 1, -1, -1) if own[i][0] > own[at][0]), None)) is not None:
            n, at = n + 1, before
        return n

    known = (2, 3, 4, 6, 8, 12)
    plain = sorted((own[at][0], n) for at in range(len(own)) for n in known if n <= lengths(at))
    assert sorted((level, n) for level, n, _ in chat_quotes.quote_chains(own)) == plain


def test_endless_quotes_give_few_chains():
    deep = [(level, level) for level in range(5_000, -1, -1)]
    assert len(list(chat_quotes.quote_chains(deep))) < 26 * len(deep)
