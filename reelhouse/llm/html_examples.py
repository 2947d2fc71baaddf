"""Labelled text blocks from which the main-text classifier learns.

These small pages are made up for training. Each text block starts with "+" if
it belongs to the article and with "-" if it is page furniture.
"""

LABELLED_PAGES = (
    """<body><nav><ul><li><a href="/">-Home</a></li><li><a href="/w">-World</a></li><li><a href="/s">-Sport</a></li></ul>
    </nav><div class="ad">-Fresh bread every morning, only at the corner shop.</div><article><h1>+Bridge opens after two years</h1>
    <p>+The new bridge over the river opened on Monday. Several hundred people crossed it on foot in the first hour, and
    the mayor thanked the builders for their patience through two long winters.<p>+It rained.</p><p>+Buses will use the
    bridge from next week on, and the old ferry keeps running until the end of the summer.</p></article><footer>-&copy; 2020
    The River News &middot; All rights reserved.</footer></body>""",
    """<body><header><a href="/">-The Garden Page</a><form>-Search</form></header><div class="cookie-notice">-We use cookies
    to improve this page. By reading on you agree to their use, as our terms explain.</div><main><h1>+How to grow beans</h1>
    <p>+Beans like warm soil. Wait until the nights are mild, then put the seeds two fingers deep into the ground.</p>
    <h2>+Watering</h2><p>+Little, but often.</p><ul><li>+In the morning, pour water on the soil and not on the leaves.</li>
    <li>+Never at noon.</li></ul></main><aside><h3>-Most read</h3><p>-Ten tips for small gardens that anyone can follow
    at home.</p><a href="/t">-Tomatoes without effort</a></aside><footer>-<a href="/i">Imprint</a> <a href="/c">Contact</a>
    </footer></body>""",
    """<body><div id="menu"><a href="/a">-Start</a> <a href="/b">About us</a></div><div class="content"><h1>+A walk in the
    hills</h1><p>+We left early and met nobody until noon. The path climbs slowly through an old beech wood, and from the
    top one can see the <a href="/sea">sea</a> on clear days.</p><p>+Bring water.</p><blockquote>+The hills are kind to
    those who go slowly.</blockquote></div><div class="comments"><h3>-Comments</h3><p>-What a lovely text, I walked there
    last year with my two sons and we all remember it fondly.</p><p>-Thanks!</p></div><div class="share">-Share this page
    </div></body>""",
    """<body><table><tr><td><a href="/1">-One</a></td><td><a href="/2">-Two</a></td><td><a href="/3">-Three</a></td></tr>
    </table><h1>+Notes on the old harbour</h1><p>+The harbour was built when ships were small. Its walls are low, its gates
    are narrow, and at low tide the boats lie on the sand.</p><p>+Few boats call here now, though every June the fishermen
    still meet for a race around the island and back.</p><p><a href="/x">-More about harbours</a></p><p><a href="/y">-Next
    page</a></p></body>""",
    """<body><nav><a href="/">-Start</a></nav><article><header><h1>+Why the clock stopped</h1></header><p>+For nine days the
    clock on the town hall showed noon. A bird had built a nest between the wheels.</p><div class="advert">-Watches and
    clocks repaired while you wait, fair prices since 1950.</div><p>+Nobody minded much.</p><p>+On the tenth day the young
    birds flew away, and the keeper set the clock right again.</p><section class="related"><a href="/r">-Birds in towns</a>
    </section></article><div class="newsletter"><p>-Get our letter every week and never miss a story from the town.</p>
    <form>-Your address</form></div></body>""",
    """<body><div class="banner">-Big summer sale: everything must go before the end of the month!</div><article><h1>+Short
    note</h1><p>+Closed today.</p></article><footer><p>-This site is run by volunteers who look after the old mill and
    keep its wheel turning all year round.</p></footer></body>""",
)
