"""Generate a small, random, fully synthetic LMS dataset that is dense with edge cases.

Values are drawn from short lists, so that nulls, duplicates, ties, dangling foreign keys, non-unique ids
and cycles all occur many times within a few hundred rows.
"""

from datetime import datetime
from random import Random

from tests.support import TEST_HANDLER, path

COURSE_IDS = [
    *(
        f"{term}-UNI00-{subject}-{n}"
        for term in (1137, 1147, 1157, 1161)
        for subject in ("BIO", "ART")
        for n in (1, 2)
    ),
    "1157-UNI00-BIO-3.UNI-SIS",
    "1157-UNI00-MAT-1.ZERO-CREDIT",
    "1157-UNI00-bio-1",
    "1157-UNI00-",
    "1157-UNI00-9X-1",
    "1152-UNI00-BIO-1",
    "1157-uni00-BIO-1",
    "MASTER-1.CONTENT",
    "ORG 1",
    "org 1",
    "ORG-É.ZERO-CREDIT",
    "SANDBOX-1 ",
]
TIMES = [
    None,
    datetime(2013, 5, 1),
    datetime(2014, 9, 1),
    datetime(2014, 9, 1, 12),
    datetime(2015, 3, 2),
    datetime(2015, 3, 2, 0, 0, 0, 1),
    datetime(2015, 9, 1),
    datetime(2016, 3, 2),
]
LOGINS = [None, "", "abc", "abc", "zed", "Abc", "éa", " a"]
TITLES = [
    None,
    "",
    "Quiz",
    "N/A",
    "a > b",
    "a><b",
    ' é, "x"\n',
    "VISTA_ORGANIZER_PAGES.label",
    "\\",
]
HANDLERS = [
    None,
    *[TEST_HANDLER, "resource/x-bb-file"] * 3,
    "resource/x-bb-asmt--link",
    "resource/x-bb-asmt-link",
    "resource/x-bbgs-nbc-contentintegration",
]
FILE_NAMES = [
    "a.mp3",
    "A.MP3",
    ".mp3",
    "a.mp3\n",
    "a b.mp4",
    "it's notes.pdf",
    "100%.pdf",
    "index.html",
    "old.htm",
]
FILE_NAMES += [
    "DVD12_a.html",
    "DVD12_a.html\n",
    "unit12_a.html",
    "T1_a.html",
    "T12_\r.html",
]
URLS = [
    "",
    " %20",
    "about:blank",
    "#top",
    "notes.PDF",
    "%20my notes.pdf\u00a0",
    "/webapps/login",
    "/webct/a",
    "/bbcswebdav/institution/a.png",
    "https://unilms.example.edu/bbcswebdav/institution/a.png",
    "/webapps/login/?next=/webapps/portal",
    "https://mail.example.edu/owa/redir.aspx?C=1&amp;URL=http%3A%2F%2Fa.example",
    "HTTP://u:p@Host.example:80/courses",
    "https://host.example?a=@b",
    "http:///",
    "/images/ci/a.gif",
    "https://media.example.edu/~video/mediaPlayer?c=1",
    "/bbcswebdav/xid-_1",
    "/bbcswebdav/courses/?x",
]
MANAGER_ROLE = "ENROLLMENT-MANAGER"
SIZES = [
    None,
    0,
    1000,
    1_000_000,
    1_000_001,
    1_050_000,
    1_150_000,
    50_000_000,
    50_000_001,
    6_000_000_000,
]


def generate_messy_tables(
    seed: int, null_course_ids: bool = False
) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice

    def random_key(count):
        """Return a foreign key below `count`, or occasionally the hot key 0, a dangling key or null."""
        return choice(
            [
                None,
                0,
                0,
                count + rng.randrange(2),
                *(rng.randrange(count) for _ in range(16)),
            ]
        )

    def with_duplicates(table_rows):
        return table_rows + rng.sample(table_rows, len(table_rows) // 8)

    course_ids = (
        COURSE_IDS + rng.sample(COURSE_IDS, 10) + [None if null_course_ids else ""] * 2
    )
    paths = with_duplicates(_generate_paths(rng))
    return {
        "course_main": [
            (pk1, course_id, choice(TITLES), choice(TIMES[:2] + TIMES[1:3]))
            for pk1, course_id in enumerate(course_ids)
        ],
        "lms_users": [
            (pk1, choice(LOGINS), "Al", choice(TITLES), choice([None, "a@x", "A@x"]))
            for pk1 in range(20)
        ],
        "course_users": with_duplicates(
            [
                (
                    random_key(40),
                    random_key(20),
                    choice([*"PPPSSSp", "P ", None]),
                    choice(TIMES[:5] * 6 + TIMES),
                )
                for _ in range(220)
            ]
        ),
        "course_contents": _generate_items(rng, random_key, paths),
        "course_assessment": [
            (pk1, random_key(40), choice([*"YYYYNy", None])) for pk1 in range(80)
        ],
        "content_link": with_duplicates(
            [
                (
                    random_key(300),
                    choice([*["COURSE_ASSESSMENT"] * 6, "course_assessment", None]),
                    random_key(80),
                )
                for _ in range(300)
            ]
        ),
        "attached_files": [(pk1, choice([None, *FILE_NAMES])) for pk1 in range(50)],
        "course_contents_files": with_duplicates(
            [(random_key(300), random_key(50)) for _ in range(300)]
        ),
        "xyf_urls": paths,
        "xyf_files": [
            (
                file_id,
                choice(SIZES),
                choice([None, "", "trash", "Trash", *["audio/mpeg", "text/html"] * 4]),
            )
            for file_id in range(400)
            if rng.random() < 0.93
        ],
        "domain_course_coll": with_duplicates(
            [(random_key(6), random_key(40)) for _ in range(70)]
            + [(1, pk1) for pk1 in range(20)]
        ),
        "domain_admin": [
            (1, MANAGER_ROLE),
            *(
                (random_key(9), choice([MANAGER_ROLE, MANAGER_ROLE.lower(), None]))
                for _ in range(16)
            ),
        ],
        "pages": [
            (page_id, choice([None, "https://a.example/"]), _generate_body(rng, paths))
            for page_id in range(20)
        ],
    }


def _generate_paths(rng: Random) -> list[tuple]:
    """Generate a file tree, then append rows that introduce extra parents, stale paths and nulls."""
    entries = [
        path(0, "/courses"),
        path(1, "/internal"),
        path(2, "/internal/courses", parent=1),
    ]

    def add_child(parent, name):
        entries.append((len(entries), parent[0], name, f"{parent[3]}/{name}"))

    for root in (entries[0], entries[2]):
        for name in [*COURSE_IDS, "GONE-1", "GONE-2", "GONE-3", "1157-UNI00-GONE"]:
            add_child(root, name)
    while len(entries) < 380:
        add_child(rng.choice(entries[3:130]), rng.choice(FILE_NAMES))
    for _ in range(70):
        left_entry, right_entry = rng.sample(entries[3:380], 2)
        entries.append(
            tuple(
                rng.choice([left, left, right, right, None])
                for left, right in zip(left_entry, right_entry)
            )
        )
    orphaned_dir = next(
        entry for entry in entries if entry[3] == "/internal/courses/GONE-1"
    )
    return [
        *entries,
        (390, orphaned_dir[0], "x", None),
        (391, 390, "y", "/y"),
        (390, 391, "x", "/y/x"),
        (392, 999, "z", "/z"),
    ]


def _generate_body(rng: Random, paths: list[tuple]) -> str | None:
    def random_url():
        course_entry = rng.choice(
            [entry for entry in paths if entry[3] and entry[3].startswith("/courses/")]
        )
        prefix = rng.choice(["/", "@X@EmbeddedFile.requestUrlStub@X@"])
        return rng.choice(
            [
                *rng.sample(URLS, 5),
                f"{prefix}bbcswebdav{course_entry[3]}{rng.choice(['', '?v=1', '#p'])}",
                f"{prefix}bbcswebdav/xid-{rng.randrange(450)}_1",
                f"{prefix}webapps/content/list?course_id=_{rng.randrange(45)}_1&mode=view",
            ]
        )

    templates = [
        '<a href="{}">é</a>',
        '<a href="{}">',
        '<A HREF="{}">',
        '<img src="{}"/>',
        '<!-- <a href="{}"> -->',
    ]
    if rng.random() < 0.3:
        return None
    return "".join(
        rng.choice(templates).format(random_url()) for _ in range(rng.randrange(5))
    )


def _generate_items(rng: Random, random_key, paths: list[tuple]) -> list[tuple]:
    """Generate content items. Items 0-259 form trees; the rest are in or below cycles, so they deploy no tests."""
    items = []
    for pk1 in range(300):
        if pk1 < 260:
            parent = rng.choice([None, 999, *[pk1 - 1 - rng.randrange(4)] * 18])
        else:
            parent = rng.randrange(260, 300) if pk1 > 260 else pk1
        handler = rng.choice(HANDLERS) if pk1 < 260 else "resource/x-bb-folder"
        available = rng.choice([*"Y" * 20, "N", "y", None])
        items.append(
            (
                pk1,
                parent,
                random_key(40),
                rng.choice(TITLES),
                handler,
                available,
                _generate_body(rng, paths),
            )
        )
    return items
