"""The names and standard notices of common licenses, as ``(label, text)`` templates."""

# Short phrases that are sufficient to identify a document's license terms.
KEY_PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# License names as they appear in prose.
NAMES = (
    ("agpl", "Affero General Public License"),
    ("apache", "Apache License"),
    ("bsd", "BSD License"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc0", "CC0 1.0"),
    ("lgpl", "Lesser General Public License"),
    ("mit", "MIT License"),
    ("mpl", "Mozilla Public License"),
)

_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {}
    General Public License as published by the Free Software Foundation, either version 3 of the
    License, or (at your option) any later version."""

# The opening sentences of the standard license headers.
NOTICES = (
    ("agpl", _GNU_NOTICE.format("Affero")),
    (
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ),
    ("gpl", _GNU_NOTICE.format("")),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    ("lgpl", _GNU_NOTICE.format("Lesser")),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction""",
    ),
    (
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

COMMON_LICENSES = (*KEY_PHRASES, *NAMES, *NOTICES)
