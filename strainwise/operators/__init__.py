"""DataFrame transformations. None of them takes a storage path.

Unless stated otherwise, ``knowns`` and ``samples`` have a unique ``seq_id`` and a ``sequence``,
null sequences are dropped, and ties are broken by lowest id.
"""
