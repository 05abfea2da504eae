"""Small sample inputs with hand-computed expected results."""

# The phone, address and email ids of users 1 to 10. Users 1-8 form one ring, 9 and 10 another.
_PHONES = (1, 1, 3, 4, 5, 4, 5, 8, 9, 10)
_ADDRESSES = (1, 1, 1, 4, 4, 6, 7, 7, 9, 9)
_EMAILS = (1, 2, 2, 2, 5, 6, 6, 8, 9, 10)

LINKS = [
    (f"user{user}:user", attribute)
    for user, (phone, address, email) in enumerate(zip(_PHONES, _ADDRESSES, _EMAILS), 1)
    for attribute in (
        f"0162-{phone}:handy",
        f"street-{address}:post",
        f"user-{email}@mail.com:mail",
        f"DE-{user}:bank",
        f"{user}:card",
    )
]

VERTICES = list(range(1, 17))
EDGES = [
    *[(1, 2), (2, 3), (2, 4), (3, 5), (6, 7), (8, 9), (8, 10)],
    *[(5, 11), (11, 12), (10, 13), (9, 14), (13, 14), (1, 15), (16, 1)],
]

VERSES = [
    "To be, or not to be,--that is the question:--",
    "Whether 'tis nobler in the mind to suffer",
    "The slings and arrows of outrageous fortune",
    "Or to take arms against a sea of troubles,",
]
