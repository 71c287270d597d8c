"""Cheap, noisy labelling functions that either label a text as toxic or abstain."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow.compute as pc

from airtally.llm.terms import BagOfWords

# Abusive words by category and language. A trailing `*` is a wildcard that matches any suffix.
LEXICONS = {
    "insults": "cretin* dimwit* dumbass* halfwit* idiot* imbecile* jerk loser losers moron* nitwit*"
    " scum scumbag* stupid",
    "contempt": "clown clowns despicable disgusting filth garbage pathetic repulsive trash useless"
    " vermin vile worthless",
    "profanity": "arsehole* asshole* bastard* bitch* bullshit cunt* dickhead* fuck* motherfuck*"
    " shit shithead* shitty slut* wanker* whore whores",
    "german": "abschaum arschloch* dummkopf hurensohn* mistkerl* schlampe* trottel vollidiot*"
    " wichser",
    "french": "abruti* connard* connasse* crétin* enculé* imbécile* salaud* salope*",
    "spanish": "cabrón cabrones estúpida* estúpido* gilipollas imbécil* pendeja* pendejo*"
    " puta putas",
}

# RE2 patterns for abusive phrases and writing styles.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such |so |just )?(?:an? )?"
    r"(?:idiot|moron|stupid|dumb|fool|loser|joke|ugly|worthless|disgrace|waste of)",
    "dismissal": r"(?i)\b(?:shut up|go to hell|screw you|piss off|drop dead|nobody likes you)\b",
    "threat": r"(?i)\b(?:kill yourself|hope you die|i(?:'ll| will) (?:kill|hurt|destroy) you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[$*]{2}hole)",
    "shouting": r"(?:[A-Z]{3,}[ ,.!?]+){4}",
    "exclaiming": r"[!?]{2}",
}

# Labelling functions based on style rather than content. Their prior weight is zero.
STYLE_LABELLING_FUNCTIONS = ("shouting", "exclaiming")
_DENSITY_THRESHOLD = 0.005


@dataclass(frozen=True)
class Voters:
    """Labelling functions: one per lexicon, one per pattern, and two that span all lexicons."""

    lexicons: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            name: terms.split() for name, terms in LEXICONS.items()
        }
    )
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    @property
    def names(self) -> list[str]:
        """The labelling function names, in the column order of the vote matrix."""
        return [*self.lexicons, "repeated_abuse", "dense_abuse", *self.patterns]

    @property
    def terms(self) -> list[str]:
        """The sorted, distinct terms across all lexicons."""
        return sorted({term for terms in self.lexicons.values() for term in terms})

    def with_lexicons(self, **lexicons: Sequence[str]) -> "Voters":
        """Return a copy with the given lexicons added."""
        return replace(self, lexicons={**self.lexicons, **lexicons})

    def poll(self, bags: BagOfWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the vote matrix (one row per text) and each text's count of words in any lexicon."""
        num_texts, terms = len(bags.texts), self.terms
        entry_idx, term_idx = bags.matches(terms)
        votes = []
        for lexicon in self.lexicons.values():
            in_lexicon = np.isin(terms, lexicon)[term_idx]
            votes.append(
                np.bincount(bags.rows[entry_idx[in_lexicon]], minlength=num_texts) > 0
            )
        matched_entries = np.unique(entry_idx)
        abuse_counts = np.bincount(
            bags.rows[matched_entries], bags.counts[matched_entries], num_texts
        )
        votes += [abuse_counts > 1, abuse_counts > _DENSITY_THRESHOLD * bags.lengths]
        for pattern in self.patterns.values():
            votes.append(pc.match_substring_regex(bags.texts, pattern).to_numpy(False))
        return np.stack(votes, axis=1), abuse_counts
