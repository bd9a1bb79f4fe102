"""Which elements of a page are dropped for their markup."""

import random

import pytest

from custlens.llm.html_text import PageLines, shared_lines


@pytest.mark.parametrize("html, lines", [
    ('<div class="content no-sidebar"><p>Story</div>', ["Story"]),
    ('<div id="search-results"><p>Story</div>', ["Story"]),
    ("<form><div>Story<button>Send</button></div></form>", ["Story"]),
    ('<div class="search"><p>Find</p><article>Story</article><p>More</p></div>', ["Story"]),
    ('<article><h2 id="related-work">Related work</h2><p>Story<div class="ad">Buy</div><form>Name</form></article>', ["Related work", "Story"]),
    ('<article>Story<div class="comments-area">Nice</div><div id="cookie-banner">Accept</div><p class="ad-slot">Buy</p><p>End</article>', ["Story", "End"]),
    ('<main><article>Story</article><ol class="comment-list"><li><article class="comment-body">Nice</article></ol></main>', ["Story"]),
    ('<article>Story<div class="related"><article>Teaser</article></div></article>', ["Story"]),
    ("<aside><article>Teaser</article></aside><nav>Menu</nav><p>Story", ["Story"]),
])
def test_only_marked_elements_go(html, lines):
    assert [line for line, _ in PageLines(html).lines] == lines


def test_long_pages_are_aligned_in_parts():
    rnd = random.Random(5)
    for _ in range(200):
        own, other = ([rnd.randrange(6) for _ in range(rnd.randrange(40))] for _ in range(2))
        whole, parts = shared_lines(own, other), shared_lines(own, other, cells=20)
        rest = iter(other)
        assert len(parts) == len(whole) and parts == sorted(set(parts)) and all(own[i] in rest for i in parts)
