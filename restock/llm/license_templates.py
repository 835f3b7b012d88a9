"""Wording of licenses and license notices, as templates with optional and replaceable regions.

A template is plain text; only its words count. ``<<beginOptional>>`` and ``<<endOptional>>``
enclose wording that may be missing. ``<<var;match=this|the work>>`` stands for one of the phrases
between the bars, ``<<var;words=20>>`` for any words, up to twenty of them.
"""

# The names by which texts refer to the commonest licenses.
NAMES: list[tuple[str, str]] = [("mit", "MIT License"), ("apache", "Apache License"), ("gpl", "General Public License")]

TEMPLATES: list[tuple[str, str]] = [
    ("mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        <<var;match=software|work>> <<beginOptional>>and associated documentation files<<endOptional>>
        (the "<<var;words=3>>"), to deal in the <<var;words=3>> without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies"""),
    ("apache", """
        Licensed under the Apache License, <<beginOptional>>Version<<endOptional>> 2.0
        <<beginOptional>>(the "License"); you may not use <<var;match=this file|these files|this work>> except
        in compliance with the License<<endOptional>>"""),
    ("gpl", """
        <<beginOptional>>This <<var;match=program|library|work|file>> is free software<<beginOptional>>;<<endOptional>>
        you can redistribute it and/or modify it under the terms of the<<endOptional>>
        GNU General Public License <<beginOptional>>as published by the Free Software Foundation;<<endOptional>>
        <<beginOptional>>either<<endOptional>> <<var;match=version|v>> <<var;match=2|3>>"""),
    ("lgpl", "GNU <<var;match=lesser|library>> General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("bsd", """
        Redistribution and use <<beginOptional>>of this software<<endOptional>> in source and binary forms,
        with or without modification, are permitted provided that the following conditions are met"""),
    ("bsd", "BSD <<var;match=2|3|4>> Clause <<beginOptional>><<var;words=2>><<endOptional>> License"),
    ("isc", """
        Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies"""),
    ("mpl", "Mozilla Public License, <<var;match=version|v>> <<var;match=1.0|1.1|2.0>>"),
    ("cc0", "CC0 <<beginOptional>>1.0<<endOptional>>"),
    ("cc-by", "licensed under <<var;match=a|the>> Creative Commons Attribution <<var;match=1.0|2.0|2.5|3.0|4.0>>"),
    ("cc-by", "CC BY <<var;match=1.0|2.0|2.5|3.0|4.0>>"),
    ("cc-by-sa", "CC BY-SA <<var;match=1.0|2.0|2.5|3.0|4.0>>"),
    ("cc-by-nd", "CC BY-ND <<var;match=1.0|2.0|2.5|3.0|4.0>>"),
    ("cc-by-nc", "CC BY-NC <<var;match=1.0|2.0|2.5|3.0|4.0>>"),
    ("cc-by-nc-sa", "CC BY-NC-SA <<var;match=1.0|2.0|2.5|3.0|4.0>>"),
    ("cc-by-nc-nd", "CC BY-NC-ND <<var;match=1.0|2.0|2.5|3.0|4.0>>"),
    ("all-rights-reserved", "Copyright <<beginOptional>>C<<endOptional>> <<var;words=12>> All rights reserved"),
]
