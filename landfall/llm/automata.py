"""Learn the format of a set of strings as a probabilistic automaton.

Implements ALERGIA (Carrasco and Oncina, 1994): build a frequency prefix tree from the examples,
then merge states whose suffix distributions are indistinguishable under the Hoeffding bound.
"""

import math
import os
from collections import Counter, deque
from collections.abc import Sequence
from dataclasses import dataclass, field

END = ""
# Log probability assigned to transitions and characters not seen in the examples.
UNSEEN_LOG_PROB = math.log(1e-5)


@dataclass(frozen=True)
class Automaton:
    """A string format model: a fixed ``prefix`` followed by states that emit character classes.

    ``states[i]`` maps a class, or ``END``, to the next state and the transition's log probability.
    ``characters`` maps a character to its class and its log probability within that class.
    """

    prefix: str
    states: tuple[dict[str, tuple[int, float]], ...]
    characters: dict[str, tuple[str, float]]

    def log_likelihood(self, text: str) -> float:
        """Return the log-likelihood of ``text``, or ``-inf`` if it lacks the prefix."""
        if not text.startswith(self.prefix):
            return -math.inf
        state, total = 0, 0.0
        for character in text[len(self.prefix) :]:
            symbol, emission_log_prob = self.characters.get(
                character, (character, UNSEEN_LOG_PROB)
            )
            state, transition_log_prob = self.states[state].get(
                symbol, (state, UNSEEN_LOG_PROB)
            )
            total += transition_log_prob + emission_log_prob
        return total + self.states[state].get(END, (state, UNSEEN_LOG_PROB))[1]


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict = field(default_factory=dict)


def infer_automaton(
    examples: Sequence[str], classes: Sequence[str], significance: float = 0.01
) -> Automaton:
    """Infer an automaton from examples. A character not in any of ``classes`` forms its own class.

    A lower ``significance`` merges more states, producing a more general model.
    """
    prefix = os.path.commonprefix(examples)
    suffixes = [example[len(prefix) :] for example in examples]
    char_to_class = {
        ord(character): members[0] for members in classes for character in members
    }
    merged_states = _merge_states(
        _build_prefix_tree([suffix.translate(char_to_class) for suffix in suffixes]),
        significance,
    )

    state_ids = {state: index for index, state in enumerate(merged_states)}
    states = tuple(
        {
            symbol: (
                state_ids[state.children.get(symbol, state)],
                math.log(n / state.counts.total()),
            )
            for symbol, n in state.counts.items()
        }
        for state in merged_states
    )
    joined = "".join(suffixes)
    class_counts = Counter(joined.translate(char_to_class))
    characters = {}
    for character, n in Counter(joined).items():
        symbol = character.translate(char_to_class)
        characters[character] = symbol, math.log(n / class_counts[symbol])
    return Automaton(prefix, states, characters)


def _build_prefix_tree(strings: Sequence[str]) -> _State:
    root = _State()
    for string, n in sorted(Counter(strings).items()):
        state = root
        for symbol in string:
            state.counts[symbol] += n
            if symbol not in state.children:
                state.children[symbol] = _State()
            state = state.children[symbol]
        state.counts[END] += n
    return root


def _merge_states(root: _State, significance: float) -> list[_State]:
    """Merge compatible states in breadth-first order and return the retained states."""
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    retained = [root]
    frontier = deque((root, symbol) for symbol in root.children)
    while frontier:
        parent, symbol = frontier.popleft()
        state = parent.children[symbol]
        target = next(
            (
                other
                for other in retained
                if _are_compatible(other, state, hoeffding_factor)
            ),
            None,
        )
        if target is None:
            retained.append(state)
            frontier.extend((state, next_symbol) for next_symbol in state.children)
        else:
            parent.children[symbol] = target
            frontier.extend(
                edge for edge in _fold_subtree(target, state) if edge[0] in retained
            )
    return retained


def _are_compatible(
    retained_state: _State, subtree: _State, hoeffding_factor: float
) -> bool:
    pairs = [(retained_state, subtree)]
    while pairs:
        left, right = pairs.pop()
        n, m = left.counts.total(), right.counts.total()
        bound = hoeffding_factor * (n**-0.5 + m**-0.5)
        if bound >= 1:
            continue
        symbols = left.counts.keys() | right.counts.keys()
        if any(abs(left.counts[s] / n - right.counts[s] / m) > bound for s in symbols):
            return False
        pairs += [
            (left.children[s], child)
            for s, child in right.children.items()
            if s in left.children
        ]
    return True


def _fold_subtree(retained_state: _State, subtree: _State) -> list[tuple[_State, str]]:
    """Merge a subtree's counts into the automaton and return the newly added edges."""
    pairs, new_edges = [(retained_state, subtree)], []
    while pairs:
        target, source = pairs.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if symbol in target.children:
                pairs.append((target.children[symbol], child))
            else:
                target.children[symbol] = child
                new_edges.append((target, symbol))
    return new_edges
