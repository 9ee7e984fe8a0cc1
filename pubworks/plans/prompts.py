"""Prompts that instruct a chat model to answer the enrichment tasks in the expected format."""

from collections.abc import Callable

from pubworks.functions.keywords import NO_KEYWORDS
from pubworks.plans.enrichment import KEYWORDS, TITLE

INSTRUCTIONS = {
    KEYWORDS: (
        "Index the publication below with Medical Subject Headings. Choose only headings that its "
        "title or abstract supports. Reply with nothing but the headings, separated by commas, or "
        f"with {NO_KEYWORDS} when none applies."
    ),
    TITLE: (
        "The text below is a publication's title, possibly embedded in a citation. Reply with "
        "nothing but the title and its subtitle, in title case. Leave out authors, journal, dates "
        "and page numbers, and do not reword it."
    ),
}


def make_chat_adapter(complete: Callable[[str, str], str]) -> Callable[[str, str], str]:
    """Adapt `complete(instruction, text)` to the `call(task, text)` that a `Service` expects."""
    return lambda task, text: complete(INSTRUCTIONS[task], text)
