from cytoscore.cli import main

main()
