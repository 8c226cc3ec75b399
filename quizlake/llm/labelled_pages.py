"""Small labelled pages, written for this library, that train the main-text model.

An element marked ``data-main`` and all below it is main text, down to elements
marked ``data-other``. The pages are made up.
"""

PAGES = [
    """<html><body><header class="site-header"><a href="/">Daily Ledger</a></header>
    <nav class="menu"><ul><li><a href="/a">World</a></li><li><a href="/b">Sport</a></li><li><a href="/c">Money</a></li></ul></nav>
    <div class="cookie-notice notice">We use cookies to improve this site. <button>Accept</button></div>
    <article data-main><h1>Harbour bridge reopens after repairs</h1><p>The bridge opened to traffic on Monday, two weeks ahead of plan.</p>
    <p>Engineers replaced forty cables and painted the towers.</p><p>Short.</p><p>The old deck had carried trams until the war.</p><p>Boats may pass at any time.</p><p>A party is planned for June, with music on both banks.</p><p>Cyclists get a lane of their own.</p><p>The toll stays as it was.</p><h2>What comes next</h2><p>The north pier is to follow next year.</p><div data-other class="ad">Buy two tyres, get one free!</div>
    <blockquote><p>It feels like new, said one driver.</p></blockquote><ul><li>Cost: four million</li><li>Workers: ninety</li></ul></article>
    <aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Rain expected</a></li><li><a href="/2">Cup final tonight</a></li></ul></aside>
    <section class="comments" id="comments"><h2>Comments</h2><div class="comment"><p>Great news for all of us who commute every day!</p></div></section>
    <footer class="footer"><p>&copy; Daily Ledger. All rights reserved.</p></footer></body></html>""",
    """<html><body><div id="header"><h1><a href="/">My garden notes</a></h1></div><div id="nav"><a href="/">Home</a> <a href="/about">About</a></div>
    <div id="content" class="content"><div class="post entry" data-main><h2>Growing beans on a balcony</h2><p>Beans need sun, water and something to climb.</p>
    <aside data-other class="ad sponsored">Ten seeds for two coins!</aside><p>Sow them in May, three to a pot, and thin them later. A stick of two metres is enough for each plant.</p>
    <p>Water them in the evening.</p><p>Feed them once.</p><p>Slugs like the young leaves, so keep the pot off the floor.</p><h3>Picking</h3><p>Pick often, and more will grow.</p><p>Keep some for seed.</p><table><tr><td>May</td><td>Sow</td></tr><tr><td>August</td><td>Pick</td></tr></table></div>
    <div class="share social"><a href="#">Share</a> <a href="#">Tweet</a></div>
    <div class="related"><h4>Related posts</h4><ul><li><a href="/x">Peas in spring</a></li></ul></div>
    <form class="subscribe"><p>Get our letter by mail</p><input name="mail"></form>
    <ol class="comment-list"><li class="comment reply"><p>Mine never grew at all, what did I do wrong?</p></li><li class="comment"><p>Thank you, very useful.</p></li></ol></div>
    <div id="sidebar" class="widget"><p>About me: I plant things.</p></div><div id="footer">Powered by beans. <a href="/imprint">Imprint</a></div></body></html>""",
    """<html><body><div class="topbar banner promo">Summer sale: all courses half price</div><div class="breadcrumb"><a href="/">Home</a> &gt; <a href="/docs">Docs</a></div>
    <main data-main><h1>Install the meter</h1><p>Switch off the power first.</p><div data-other class="notice">This page is under review.</div><div data-other class="ad">Win a new drill today!</div><h2>Tools</h2><p>You need a screwdriver and pliers.</p><p>Mark the holes, then drill them.</p><p>Hang the case and fix it with two screws.</p><h2>Wires</h2><p>Blue goes left.</p><p>Brown goes right.</p><p>Close the lid and switch the power on again.</p><pre>step one\nstep two</pre>
    <dl><dt>Voltage</dt><dd>230 V</dd></dl><figure><figcaption>The meter from the front</figcaption></figure></main>
    <nav><a href="/prev">Previous</a><a href="/next">Next</a></nav><form action="/search"><label>Search the manual</label><input></form>
    <div class="newsletter signup popup modal">Sign up for news and offers!</div><footer><ul><li><a href="/t">Terms</a></li><li><a href="/p">Privacy</a></li></ul></footer></body></html>""",
    """<html><body><nav><ul><li><a href="/n">News</a></li></ul></nav><div class="ad advert advertisement sponsored">The best shoes of the year are here.</div>
    <article data-main><header><h1>Owls return to the old mill</h1><p>A pair has nested there since March.</p></header><section><p>Three chicks were counted last week. The miller keeps the door shut.</p>
    <p>Yes.</p><div data-other class="ad advert">Feed birds with us.</div><form data-other class="signup"><p>Get owls by mail</p></form><p>The first egg was seen in April.</p><p>Visitors can watch from the far bank.</p><p>Please bring no dogs, and do not use a flash.</p><p>It gets dark at nine.</p><h3>What they eat</h3><p>Mostly mice, and now and then a frog.</p></section></article>
    <div class="alert warning notice" role="alert">Your browser is out of date.</div>
    <section id="disqus" class="discussion responses"><p>We saw them too, they are beautiful and very loud at night.</p></section>
    <footer><p>Text and pictures: the mill trust.</p></footer></body></html>""",
    """<html><body><div class="wrapper"><div class="masthead">Town Crier</div><div class="main"><div class="article-body story text" data-main><h1>Council votes on trees</h1>
    <p>Sixty trees will be planted along the river this autumn, the council decided by nine votes to four.</p><p>Limes and maples make up the most of them.</p><p>Schools may adopt a tree.</p><p>The mayor was pleased.</p><p>Work starts at the weir and moves down to the old port.</p><p>No road will be closed.</p><p>Opponents fear for the parking spaces.</p>
    <div data-other class="ad banner">Cheap spades!</div><nav data-other><a href="/s">Share this story</a></nav><div>The first trees arrive in October.</div></div><div class="recommended teaser"><p>You may also like: <a href="/q">Ten walks by the river</a></p></div></div>
    <div class="right rail sidebar"><div class="ads">Cheap flights from here</div></div><div class="copyright legal">All rights reserved.</div></div></body></html>""",
]
