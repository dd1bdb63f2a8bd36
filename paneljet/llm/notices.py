"""License notices to search for: (license, text)."""

_GNU = """This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License
    as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

NOTICES = [
    ("all-rights-reserved", "All rights reserved."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met:"""),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("AGPL-3.0", _GNU.format("program", "Affero", "3")),
    ("GPL-2.0", _GNU.format("program", "", "2")),
    ("LGPL-2.1", _GNU.format("library", "Lesser", "2.1")),
    ("LGPL-3.0", _GNU.format("program", "Lesser", "3")),
    ("LGPL-3.0", _GNU.format("library", "Lesser", "3")),
    ("GFDL", """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation
        License"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies."""),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
        it and redistribute it freely, subject to the following restrictions:"""),
    ("PostgreSQL", """Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without
        fee, and without a written agreement is hereby granted"""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("CDDL-1.0", "subject to the terms of the Common Development and Distribution License"),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    *((f"CC-{short}-{version}", text) for short, name in _CREATIVE_COMMONS.items() for version, kind in (("4.0", "International"), ("3.0", "Unported"))
      for text in (f"licensed under a Creative Commons {name} {version} {kind} License", f"licensed under the Creative Commons {name} {version} {kind} License",
                   f"licensed under CC {short} {version}")),
]
