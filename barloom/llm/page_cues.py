"""Classify HTML elements as main content or boilerplate using weighted markup features.

A *cue* is a feature of an element: its role, a class name, its id or its position in the page.
Its weight is the log odds that an element with that cue contains main content. Without a learned weight,
a name scores the sum of its word weights, so "social-links" is boilerplate but "social-impact" is not.
"""

from collections.abc import Mapping, Sequence

from barloom.llm.html_tokens import HIDDEN_ROLE, Element

_OWN_HEADER, _FURTHER_ARTICLE, _WRAPS_PAGE = (
    "#own-header",
    "#further-article",
    "#wraps-page",
)

# Prior weights, before training on labelled pages. Roles are in angle brackets; the rest are class or id words.
_CUES_BY_WEIGHT = {
    -12: f"<{HIDDEN_ROLE}> <audio> <button> <canvas> <iframe> <noscript> <object> <select> <svg> <template> <video>",
    -9: """<aside> <dialog> ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comment comments
           consent cookie cookies disqus navbar pagination popup sponsored""",
    -6: f"""<footer> <form> <header> <menu> <nav> <{_FURTHER_ARTICLE}> footer masthead menu modal nav navigation
            newsletter notice promo replies sidebar subscribe""",
    -4: "advertising alert banner header related share social sponsor",
    0: """area articles bar block bottom box button buttons container icons item items left links list media page
          panel posts right section site stories top widget wrap wrapper""",
    6: f"<article> <main> <{_WRAPS_PAGE}> content",
}
_PRIOR_WEIGHTS = {
    cue: weight for weight, cues in _CUES_BY_WEIGHT.items() for cue in cues.split()
}
# Unknown words are assumed to be topic words, which are typical of article section names.
_TOPIC_WORD_WEIGHT = 3
_BOILERPLATE_THRESHOLD = -2

MAX_CUE_WEIGHT = max(_CUES_BY_WEIGHT)


def get_prior_weight(cue: str) -> float:
    return sum(
        _PRIOR_WEIGHTS.get(word, 0 if word.startswith("<") else _TOPIC_WORD_WEIGHT)
        for word in cue.split()
    )


class PageOutline:
    """Assigns roles to a page's elements and flags boilerplate using ``learned_weights``."""

    def __init__(
        self, elements: Sequence[Element], learned_weights: Mapping[str, float]
    ):
        self.elements = elements
        self.learned = learned_weights
        self.roles, in_article = [], []
        for element in elements:
            in_article.append(
                element.role in ("article", "main")
                or bool(in_article)
                and in_article[element.parent]
            )
            role = (
                _OWN_HEADER
                if element.role == "header" and in_article[-1]
                else element.role
            )
            wraps_page = (
                element.heading == 1 and 3 * element.words > 2 * elements[0].words
            )
            self.roles.append([role, _WRAPS_PAGE] if wraps_page else [role])
        self.is_furniture = self._judge()

        # Select the main article by highest-ranking heading, then sufficient word count, then document order.
        articles = [
            index for index, (role, *_) in enumerate(self.roles) if role == "article"
        ]
        articles = [
            index
            for index in articles
            if not self.is_furniture[index] and elements[index].words
        ]
        max_words = max((elements[index].words for index in articles), default=0)
        sort_keys = {
            index: (elements[index].heading, 4 * elements[index].words < max_words)
            for index in articles
        }
        self.article = min(articles, key=sort_keys.get, default=None)
        if len(articles) > 1:
            in_main_article = self.within(self.article)
            for index in articles:
                if (
                    not in_main_article[index]
                    or 10 * elements[index].words < 9 * elements[self.article].words
                ):
                    self.roles[index] = (
                        [_FURTHER_ARTICLE] if elements[index].name == "article" else []
                    )
            self.is_furniture = self._judge()

    def within(self, ancestor: int) -> list[bool]:
        in_subtree = []
        for index, element in enumerate(self.elements):
            in_subtree.append(
                index == ancestor or index > ancestor and in_subtree[element.parent]
            )
        return in_subtree

    def cues(self, index: int) -> set[str]:
        """Return an element's cues, excluding generic roles such as div and p, which carry no signal."""
        return (
            {f"<{role}>" for role in self.roles[index]} & _PRIOR_WEIGHTS.keys()
        ).union(self.elements[index].names)

    def _judge(self) -> list[bool]:
        """Flag boilerplate by score: parent score plus role weights plus the most negative name weight, capped at 0."""
        scores = [0.0]
        for element, roles in zip(self.elements[1:], self.roles[1:]):
            score = scores[element.parent] + sum(
                self._weight(f"<{role}>") for role in roles
            )
            if element.names:
                score += min(0, *map(self._weight, element.names))
            scores.append(min(score, 0))
        return [score < _BOILERPLATE_THRESHOLD for score in scores]

    def _weight(self, cue: str) -> float:
        if cue in self.learned:
            return self.learned[cue]
        return (
            sum(map(self._weight, cue.split())) if " " in cue else get_prior_weight(cue)
        )
