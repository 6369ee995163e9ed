from tradeloom.cli import main

main()
