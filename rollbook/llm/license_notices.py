"""Default notice templates for the license scanner."""

from typing import NamedTuple

# Passage words may appear anywhere in a block. That is too permissive for short templates, so
# license names and the three phrases counted in every report must match as consecutive words.
PASSAGE = "passage"
NAME = "name"
PHRASE = "phrase"


class NoticeTemplate(NamedTuple):
    """A template that matches blocks containing at least ``threshold`` of its distinct words."""

    label: str
    wording: str
    threshold: float = 1.0
    kind: str = PASSAGE


PHRASE_NOTICES = (
    NoticeTemplate("cc-by", "CC BY", kind=PHRASE),
    NoticeTemplate("gpl", "General Public License", kind=PHRASE),
    NoticeTemplate("reserved", "All rights reserved", kind=PHRASE),
)

# Common names of public licenses, keyed by label.
_LICENSE_NAMES = {
    "agpl": ("Affero General Public License", "GNU AGPL"),
    "apache-2.0": (
        "Apache License 2.0",
        "Apache License, Version 2.0",
        "Apache 2.0 License",
    ),
    "bsd": ("BSD License", "BSD 2-Clause", "BSD 3-Clause"),
    "cc-by": ("Creative Commons Attribution",),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": (
        "CC BY-ND",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "cc-by-sa": ("CC BY-SA", "CC BY-NC-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0 1.0", "CC0 Public Domain"),
    "gpl": ("GNU GPL",),
    "isc": ("ISC License",),
    "lgpl": ("Lesser General Public License", "GNU LGPL"),
    "mit": ("MIT License",),
    "mpl-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"),
}
# Labels that are also SPDX identifier prefixes.
_SPDX_LABELS = (
    "agpl",
    "apache-2.0",
    "bsd",
    "gpl",
    "isc",
    "lgpl",
    "mit",
    "mpl-2.0",
    "unlicense",
)

NAME_NOTICES = (
    *(
        NoticeTemplate(label, name, kind=NAME)
        for label, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        NoticeTemplate(label, f"SPDX-License-Identifier: {label}", kind=NAME)
        for label in _SPDX_LABELS
    ),
)

# Sentences from standard license notices, which often appear with minor rewording.
PASSAGE_NOTICES = (
    NoticeTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file"
        " except in compliance with the License",
        0.8,
    ),
    NoticeTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        0.8,
    ),
    NoticeTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
        0.8,
    ),
    NoticeTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        0.8,
    ),
    NoticeTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        0.8,
    ),
    NoticeTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        0.8,
    ),
    NoticeTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software",
        0.8,
    ),
)

STANDARD_NOTICES = PHRASE_NOTICES + NAME_NOTICES + PASSAGE_NOTICES
