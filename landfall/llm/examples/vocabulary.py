"""Generate neutral filler words for synthetic examples."""

from random import Random

# Common words from prose, source code and URLs.
COMMON_WORDS = """
    about account after answer archive article authorization because between book build business
    change children city client community company config content country data default description
    development document download education environment every example family feature garden
    government group guide handler health history house index information international journal
    kitchen knowledge language library light manager market message method music nation network
    news night number other people picture problem product project question quick report request
    research response school science search service should station story string student system
    table there thing thought through together travel university update value version water
    weather where which window without world writer year young zone
""".split()

_ONSETS = (
    "b bl c ch d f g gr h j k l m n p pf qu r s sch sh st t th tr v w wh z".split()
)
_RIMES = "a ai an at e ea eau ed en er es eux i ie in ing ion it o on or os ou u ue ung".split()


def generate_word(rng: Random) -> str:
    """Return a common word, or a pronounceable pseudoword that mimics a name or foreign word."""
    if rng.random() < 0.5:
        return rng.choice(COMMON_WORDS)
    syllables = (
        "".join(rng.choices(_ONSETS, k=rng.choice((0, 1, 1, 1, 2))))
        + rng.choice(_RIMES)
        for _ in range(rng.randint(1, 3))
    )
    return "".join(syllables)


def generate_words(rng: Random, min_words: int, max_words: int) -> list[str]:
    """Generate between ``min_words`` and ``max_words`` filler words, inclusive."""
    return [generate_word(rng) for _ in range(rng.randint(min_words, max_words))]


def fill_digits(rng: Random, template: str) -> str:
    """Replace each ``#`` in the template with a random digit."""
    return "".join(str(rng.randrange(10)) if char == "#" else char for char in template)
